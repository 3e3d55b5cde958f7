"""Remove lines whose template recurs across documents, using a fixed-depth parse tree (Drain; He et al., 2017).

Tokens containing a digit, ``@`` or ``://`` are masked as variables up front. The tree then branches on a
line's token count and on each of its leading tokens. Within a leaf, lines that match at enough positions
share a template, and the remaining positions become wildcards. A log parser finds templates by scanning
lines sequentially. Here they are derived from each leaf's per-position token frequencies, so the result
is independent of row order and a large leaf is distributed across the cluster like any other aggregation.

Implemented entirely in Spark SQL. Lines are tokenized only if their leaf contains enough lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rakewell.llm.documents import (
    KEY_COLUMNS,
    id_from_sort_key,
    key_columns,
    text_or_empty,
    join_decisions,
)
from rakewell.llm.expressions import let
from rakewell.llm.staging import Materializer, keep, work_tables
from rakewell.operators.joins import salted_join

WILDCARD = "<*>"
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for template mining.

    A template is recurring if it appears in at least ``min_documents`` documents. ``depth`` is the number
    of leading tokens used to select a line's leaf. A line is generalised only if at least a ``similarity``
    fraction of its tokens are frequent at their positions.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.6

    def __post_init__(self):
        if self.min_documents < 2 or self.depth < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "min_documents must be at least 2, depth at least 1, and similarity in (0, 1]"
            )


def drop_recurring_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines that match recurring templates from ``text``, and add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, each template's lines are retained in the smallest-id document that has them.
    Text is split on line feeds, whitespace is normalised for comparison, and blank lines are preserved.
    Null or empty text has zero lines and is left unchanged. Rows with the same id and text count as one
    document, null ids sort last, and existing output columns are overwritten.
    """
    with work_tables(docs.sparkSession, "templates") as materialize:
        templated = _assign_line_templates(docs, settings, materialize)
        lines = materialize(
            templated.withColumn("template", unhex(sha2("template", 256)))
        )
        recurring = materialize(_aggregate_recurring_templates(lines, settings))
        dropped = salted_join(
            lines,
            recurring.select("template", "first"),
            ["template"],
            key_sizes=recurring,
        )
        if keep_first:
            dropped = dropped.filter(struct(*KEY_COLUMNS) != col("first"))
        decisions = keep(
            dropped.groupBy(*KEY_COLUMNS).agg(
                collect_list("line_no").alias("line_nos")
            ),
            "dropped-lines",
        )

    def build_columns(decision: Column) -> dict[str, Column]:
        def rebuild_text(lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), decision["line_nos"]
            )
            return array_join(
                transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        text = text_or_empty()
        n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
        return {
            "text": when(decision.isNull(), col("text")).otherwise(
                let(split(text, "\n"), rebuild_text)
            ),
            "n_lines": when(text == "", 0).otherwise(n_newlines + 1),
            "n_dropped": zeroifnull(array_size(decision["line_nos"])),
        }

    return join_decisions(docs, decisions, build_columns)


def find_recurring_templates(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` drops, with its ``n_documents`` and ``first_doc_id``."""
    with work_tables(docs.sparkSession, "templates") as materialize:
        recurring = _aggregate_recurring_templates(
            _assign_line_templates(docs, settings, materialize), settings
        )
        first_doc_id = id_from_sort_key(col("first.id")).alias("first_doc_id")
        return keep(
            recurring.select("template", "n_documents", first_doc_id), "templates"
        )


def _assign_line_templates(
    docs: DataFrame, settings: TemplateSettings, materialize: Materializer
) -> DataFrame:
    """Assign a ``template`` to each line whose leaf is large enough to contain a recurring template."""
    lines = _explode_lines(docs).withColumn(
        "leaf", _leaf_key(col("line"), settings.depth)
    )

    def filter_frequent(df: DataFrame, key: str) -> DataFrame:
        counts = materialize(
            df.groupBy(key)
            .agg(count("*").alias("n"))
            .filter(col("n") >= settings.min_documents)
        )
        return salted_join(df, counts, [key], key_sizes=counts)

    # Lines with only variable tokens, such as rows of numbers, are left unmasked and must match literally.
    masked = let(
        _mask_variable_tokens(col("line")),
        lambda line: when(line.rlike(r"\p{L}"), line).otherwise(col("line")),
    )
    frequent_leaf_lines = materialize(
        filter_frequent(lines, "leaf").drop("n").distinct().withColumn("line", masked)
    )
    candidates = frequent_leaf_lines.filter("line != ''")

    words = split("line", " ")
    tokens = (
        candidates.select(
            *KEY_COLUMNS, "line_no", "leaf", posexplode(words).alias("place", "token")
        )
        .withColumn("slot", xxhash64("leaf", "place", "token"))
        .drop("leaf", "token")
    )
    profiles = (
        filter_frequent(tokens, "slot")
        .groupBy(*KEY_COLUMNS, "line_no")
        .agg(sort_array(collect_list(struct("n", "place")), asc=False).alias("profile"))
    )
    template = _build_template(words, col("profile"), settings.similarity)
    joined = candidates.join(profiles, [*KEY_COLUMNS, "line_no"], "left")
    return joined.select(
        *KEY_COLUMNS, "line_no", coalesce(template, "line").alias("template")
    )


def _aggregate_recurring_templates(
    lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the recurring templates with their line count ``n``, ``n_documents`` and ``first`` document key."""
    counts_per_doc = lines.groupBy("template", *KEY_COLUMNS).count()
    template_stats = counts_per_doc.groupBy("template").agg(
        F.sum("count").alias("n"),
        count("*").alias("n_documents"),
        F.min(struct(*KEY_COLUMNS)).alias("first"),
    )
    return template_stats.filter(col("n_documents") >= settings.min_documents)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per line, with whitespace collapsed and trimmed."""
    raw = col("raw")
    lines = docs.select(*key_columns(), text_or_empty().alias("text"))
    lines = lines.select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    needs_normalizing = raw.contains("  ") | raw.contains("\t") | raw.contains("\r")
    normalized = when(
        needs_normalizing, regexp_replace(raw, r"[ \t\r]+", " ")
    ).otherwise(raw)
    return lines.select(*KEY_COLUMNS, "line_no", trim(normalized).alias("line"))


def _mask_variable_tokens(text: Column) -> Column:
    return regexp_replace(text, _VARIABLE_TOKEN_PATTERN, WILDCARD)


def _leaf_key(line: Column, depth: int) -> Column:
    """Hash a line's path through the parse tree: its token count, then its masked leading tokens."""
    n_tokens = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    return xxhash64(n_tokens, _mask_variable_tokens(substring_index(line, " ", depth)))


def _build_template(words: Column, profile: Column, similarity: float) -> Column:
    """Replace a line's variable words with wildcards, or return null if too few words are frequent.

    ``profile`` lists the frequent positions by descending count. The count at the last position needed to reach
    ``similarity`` estimates the template's support. Words with at most half that count are treated as variable.
    """

    def apply_wildcards(words: Column) -> Column:
        n_required = ceil(F.round(size(words) * similarity, 9)).cast("int")
        support = get(profile, n_required - 1)["n"]
        fixed_positions = F.filter(profile, lambda entry: 2 * entry["n"] > support)[
            "place"
        ]
        variable_positions = array_except(
            sequence(lit(0), size(words) - 1), fixed_positions
        )
        entries = concat(
            transform(
                fixed_positions,
                lambda pos: struct(pos.alias("place"), words[pos].alias("word")),
            ),
            transform(
                variable_positions,
                lambda pos: struct(pos.alias("place"), lit(WILDCARD).alias("word")),
            ),
        )
        return when(support.isNotNull(), array_join(sort_array(entries)["word"], " "))

    return let(words, apply_wildcards)
