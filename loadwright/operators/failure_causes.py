"""Group free-text failure messages into causes using log template mining, without pairwise comparison.

Two messages share a cause if they match the same template. Values that look variable, such as paths and numbers, are
masked first. Other variable words are inferred from the data by finding a position at which otherwise identical
messages have several different words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    max_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    trim,
    when,
)

from loadwright.codes import Status
from loadwright.operators.joins import lookup_join
from loadwright.storage.scratch import materialize

WILDCARD_TOKEN = "<*>"

# (pattern, replacement) pairs that mask the variable parts of a message, applied in order.
MASKING_RULES = [
    (r"\ADescription:\s*+|(?m:^\s*+(?:Trace:|at \S++\().*+)", ""),
    (r"""(?<!\w)(?:'[^'\n]*+'|"[^"\n]*+"|`[^`\n]*+`)""", "<text>"),
    (r"(?<!\S)[^\s/\\]*+[/\\]\S*[^\s.,;:]", "<path>"),
    (r"(?U)(?<![\w\[])\[?+\p{L}[\w-]*+\]?+(?:\.\[?+\w[\w-]*+\]?+)++", "<name>"),
    (r"(?U)(?<![\w-])(?=[\w-]*?\d)[\w-]++(?:[.,:]\d++)*+", "<number>"),
    (r"\s++", " "),
]


def _normalized_message() -> Column:
    message = col("description")
    task_name = col("process_step")
    has_task_prefix = message.startswith(concat(task_name, lit(" ")))
    message = when(
        has_task_prefix, concat(lit("<task>"), substr(message, length(task_name) + 1))
    ).otherwise(message)
    for pattern, replacement in MASKING_RULES:
        message = regexp_replace(message, pattern, replacement)
    return trim(message)


def _extract_templates(
    messages: DataFrame, min_variants: int, min_words: int
) -> DataFrame:
    """Map each message to its single-wildcard template with the most variants, if that has ``min_variants`` or more."""
    words = split("sentence", " ")
    position = col("position")
    template = concat_ws(
        " ",
        F.slice(words, 1, position - 1),
        lit(WILDCARD_TOKEN),
        F.slice(words, position + 1, size(words)),
    )
    candidates = (
        messages.filter(size(words) >= min_words)
        .withColumn("position", explode(sequence(lit(1), size(words))))
        .select("sentence", template.alias("cause"))
    )
    frequent_templates = (
        candidates.groupBy("cause")
        .agg(count("*").alias("variants"))
        .filter(col("variants") >= min_variants)
    )
    best_template = max_by("cause", struct("variants", "cause")).alias("cause")
    return (
        lookup_join(candidates, frequent_templates, ["cause"])
        .groupBy("sentence")
        .agg(best_template)
    )


def rank_failure_causes(
    log: DataFrame, min_variants: int = 3, min_words: int = 5
) -> DataFrame:
    """Return one row per cause of the log's Failed events, in descending order of affected runs.

    :param min_variants: minimum number of distinct words at a position for it to be treated as variable.
    :param min_words: minimum message length for template extraction. Shorter messages would be too generic with a
        wildcard, so they are grouped by their masked text only.
    """
    failures = materialize(
        log.filter(col("status_id") == Status.FAILED)
        .groupBy(_normalized_message().alias("sentence"), "queue_id")
        .agg(
            count("*").alias("event_count"),
            F.min("process_date").alias("first_seen"),
            F.max("process_date").alias("last_seen"),
            F.min("description").alias("example"),
        )
    )
    templates = materialize(
        _extract_templates(
            failures.select("sentence").distinct(), min_variants, min_words
        )
    )
    return (
        lookup_join(failures, templates, ["sentence"], "left")
        .groupBy(coalesce("cause", "sentence").alias("cause"))
        .agg(
            count_distinct("queue_id").alias("run_count"),
            F.sum("event_count").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
        .orderBy(desc("run_count"), desc("event_count"), "cause")
    )
