"""Synthetic texts and small DataFrames for the text operator tests."""

import random

from tests.support import frame, collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    " \t\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "  It's   they'll\tWE'VE\r\n\n 12,345.60 !!! ",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ straße ﬁn",
    "日本語のテキスト、そして 한국어",
    "👩‍👩‍👧 é \U0001d518 �",
    "no break line\u0085next　wide\x1cfile\x00nul",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <s> </s> <unk> <0x41>",
    "a" * 3000,
    " " * 100 + "x",
    "ha " * 400,
]

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ri to mu na shi ke yo".split(),
    "or": "orn gul dra zek bur thal ung ost".split(),
    "жи": "жи ва ло ст ни ко ме ря".split(),
}


def words(count, seed, lang="ka"):
    """Generate random words, most of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def prose(count, seed, lang="ka"):
    """Generate random text with ten words per sentence and two sentences per line."""
    tokens = words(count, seed, lang)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def documents(spark, texts, lang="ka"):
    """Create a multi-partition documents DataFrame from a list of texts or an ID-to-text dict."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, lang, "test", len(text or "")) for doc_id, text in id_text_pairs
    ]
    return frame(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def collect_by_id(df, *columns, key="doc_id"):
    """Map each ID to its column value, or to a tuple for multiple columns. IDs must be unique."""
    records = collect_records(df)
    by_id = {row[key]: tuple(row[column] for column in columns) for row in records}
    assert len(by_id) == len(records)
    return (
        by_id
        if len(columns) > 1
        else {row_id: value for row_id, (value,) in by_id.items()}
    )
