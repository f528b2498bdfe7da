"""Score document quality by combining rule votes with a label model (Dawid and Skene, 1979).

No single rule determines the result. Expectation-maximisation (EM) estimates each rule's vote
distribution on good and bad documents from corpus-wide rule agreement, without labelled data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from barwright.llm.frames import expand_struct, named, stored, sanitize_text
from barwright.llm.text_measures import measures

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
# At most 3 ** MAX_RULES vote patterns are collected to the driver, regardless of corpus size.
MAX_RULES = 10
# Per-class pseudocounts for correct votes, abstentions and incorrect votes. They prevent the model
# from inverting the meaning of the rules on a small or entirely clean corpus.
PRIOR_RIGHT = 2.0
PRIOR_SILENT = 1.0
PRIOR_WRONG = 0.1
MAX_STEPS, TOLERANCE = 200, 1e-9


class LabelingRule(NamedTuple):
    """SQL predicates on the text metrics that vote bad or good. Abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    LabelingRule("length", bad="n_words < 20"),
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("shouting", bad="n_capitals > 0.4 * word_chars"),
    LabelingRule("exclamations", bad="n_exclamations > 0.25 * n_words"),
    LabelingRule("stutter", bad="n_stutters > 0.2 * n_words"),
    LabelingRule("repeated_runs", bad="n_repeat_words > 0.3 * n_words"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.5 * n_lines"),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    LabelingRule(
        "letters",
        bad="n_punctuation > 0.2 * word_chars OR n_digits > 0.5 * word_chars",
        good="n_punctuation < 0.14 * word_chars AND n_stutters < 0.15 * n_words",
    ),
    LabelingRule(
        "prose",
        bad="n_symbols + n_exclamations + n_stutters > 0.3 * n_words",
        good="n_words >= 20 AND n_capitals < 0.2 * word_chars"
        " AND n_symbols < 0.05 * n_words AND n_repeat_words <= 0.3 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's vote probabilities given a good or bad document."""

    good_share: float
    on_good: list[dict[int, float]]
    on_bad: list[dict[int, float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        outcomes = (
            (
                p_good * on_good[GOOD] + p_bad * on_bad[BAD],
                p_good * on_good[BAD] + p_bad * on_bad[GOOD],
            )
            for on_good, on_bad in zip(self.on_good, self.on_bad, strict=True)
        )
        return [correct / (correct + incorrect) for correct, incorrect in outcomes]

    def prior_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio (good versus bad) of a rule's vote."""
        return math.log(self.on_good[rule_index][vote] / self.on_bad[rule_index][vote])

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good given its votes."""
        log_odds = self.prior_odds() + sum(
            self.evidence(*rule_vote) for rule_vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model and return the scored documents along with the model.

    The output contains ``keys``, the text metrics, ``votes`` and the posterior ``quality``. Null
    text is treated as empty, and long texts are not truncated. Duplicate rows are each scored and
    each contribute to the fit. Empty input gives empty output and the prior model. Columns other
    than ``keys`` and ``text`` are ignored.

    The text is scanned once using only built-in functions. Only the counts of distinct vote
    patterns are shuffled.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    vote_exprs = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    metrics_df = docs.select(
        *map(named, keys), expand_struct(measures(sanitize_text("text")))
    )
    votes_df = stored(metrics_df, "measures").withColumn("votes", array(*vote_exprs))
    pattern_counts = votes_df.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): count for votes, count in sorted(pattern_counts)}, len(rules)
    )
    log_odds = lit(model.prior_odds())
    for rule_index in range(len(rules)):
        evidence = lit([model.evidence(rule_index, vote) for vote in VOTES])
        log_odds += evidence[col("votes")[rule_index] - BAD]
    return votes_df.withColumn("quality", 1 / (1 + exp(-log_odds))), model


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model with EM, given the document count for each vote pattern.

    EM is initialised from the baseline heuristic: a document is good if no rule votes bad.
    """
    posteriors = {votes: float(BAD not in votes) for votes in pattern_counts}
    for _ in range(MAX_STEPS):
        good_counts = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
            [
                _vote_probabilities(good_counts, rule_index, GOOD)
                for rule_index in range(n_rules)
            ],
            [
                _vote_probabilities(bad_counts, rule_index, BAD)
                for rule_index in range(n_rules)
            ],
        )
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < TOLERANCE
            for votes in pattern_counts
        ):
            break
    return model


def _vote_probabilities(
    weights: Mapping[tuple[int, ...], float], rule_index: int, label: int
) -> dict:
    vote_counts = {label: PRIOR_RIGHT, ABSTAIN: PRIOR_SILENT, -label: PRIOR_WRONG}
    for votes, weight in weights.items():
        vote_counts[votes[rule_index]] += weight
    total = sum(vote_counts.values())
    return {vote: weight / total for vote, weight in vote_counts.items()}
