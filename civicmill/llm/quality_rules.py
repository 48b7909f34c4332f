"""Human-readable quality filtering rules learned from labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.corpus import sample_labelled_docs
from civicmill.llm.decision_list import DecisionList, learn_decision_list
from civicmill.llm.text_statistics import text_ratio_columns, add_text_counts
from civicmill.operators.columns import alias_columns
from civicmill.sources.scratch import scratch_scope

GOOD_LABEL = 1

# Thresholds for the base rules, which apply regardless of the learned rules.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    seed: int = 0,
) -> DecisionList:
    """Learn a decision list that flags documents whose label is not 1.

    Rules are fitted on the text ratios of at most ``max_examples`` labelled documents, excluding any
    that fail the base rules. Null labels and IDs are ignored, and a duplicate ID counts once, with its
    lowest label. Unless both classes have examples, the list has no rules and accepts everything.
    """
    with scratch_scope(docs.sparkSession):
        sample = add_text_counts(
            sample_labelled_docs(docs, labels, label_col, max_examples, seed)
        )
        examples = sample.select(
            "doc_id",
            "label",
            *alias_columns(undecided=~_fails_base_rules(), **text_ratio_columns()),
        ).toArrow()
    # Filter in Arrow: Spark would recompute the text counts in a second Python worker per task.
    examples = (
        examples.filter(examples["undecided"])
        .sort_by("doc_id")
        .drop_columns(["doc_id", "undecided"])
    )
    return learn_decision_list(examples.to_pandas(), GOOD_LABEL, seed=seed)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text counts, ``base_failed``, the matching learned ``rule`` (if any) and ``kept``.

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows get the
    same result and empty input stays empty. Null or empty text has no words and fails the base
    rules. Other columns pass through, including nulls, unless an added column has the same name.
    """
    base_failed = _fails_base_rules()
    ratios = text_ratio_columns()
    passes_rules = ~base_failed & (rules.label(ratios) == GOOD_LABEL)
    return add_text_counts(docs).withColumns(
        {"base_failed": base_failed, "rule": rules.reason(ratios), "kept": passes_rules}
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows kept by ``apply_quality_rules``, with all columns unchanged."""
    return (
        apply_quality_rules(docs.select("text", F.struct("*").alias("row")), rules)
        .where("kept")
        .select("row.*")
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
