"""Per-file license detection from a file's own notices, falling back to the nearest license file.

Notices and license files are matched to templates by the cosine similarity of their unigram and
bigram TF-IDF vectors. Vectors are stored as one row per term, so a dot product is a join on the
term and only shared terms add cost. Duplicate notices are the norm and are scored once. Only
DataFrame functions are used, and the only text shuffled is that of notices and license files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    lag,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm.frames import Lookup, pack_with_unique_key
from daybook.llm.license_templates import ALL_RIGHTS_RESERVED, build_standard_templates
from daybook.sources.scratch import ScratchFolder

UNRECOGNISED = "NOASSERTION"

# A lowercased sentence containing any of these keywords is treated as part of a notice.
_LEGAL_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights reserved|public domain|permission|distribut|warrant|terms of|"
    r"free software|creative commons|\b(cc[ -]by|gnu\b|[al]?gpl(\b|v)|version \d)"
)
_COPYRIGHT_LINE_PATTERN = (
    r"^\W*copyright\W+(c\W+)?\d{4}(?!.*(licen[cs]|rights reserved))"
)
# License names that appear in file names, such as MIT-LICENSE or LICENSE.APACHE.
_SHORT_NAME_PATTERN = r"(mit|isc|bsd|apache|mpl|[al]?gpl)(v?\d)?"
_LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)(({_SHORT_NAME_PATTERN}[-_]|un)?licen[cs]e|copying\d?)([-_][\w-]+(\.\d+)*)?"
    rf"(\.({_SHORT_NAME_PATTERN}|lesser|lib))?(\.(txt|md|rst))?$"
)
# Matches the first two non-blank lines, or a line underlined with "===".
_HEADING_PATTERN = r"\A\s*+[^\n]*+\s*+[^\n]*+|(?<=\n)[^\n]++(?=\n===)"
# Maximum difference in line number between consecutive lines of the same notice.
_NOTICE_GAP = 5


def scan_licenses(
    files_df: DataFrame,
    templates_df: DataFrame | None = None,
    min_cosine: float = 0.4,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `path`, `license`, `cosine`, `origin` and `license_path` of each input row.

    `templates_df` has the columns `license` and `text`. A match requires a cosine similarity of at
    least `min_cosine` and a shared term that is not common to most licenses (so "licensed under"
    is not enough). `origin` is the first of these that applies:

    - `license_file`: the file is named like `LICENSE` or `COPYING`. If its full text, headings and
      notices all fail to match, its license is `NOASSERTION`, which overrides license files in
      parent directories.
    - `header`: a notice anywhere in the text matches or, failing that, one of its sentences does.
      "All rights reserved" applies only if no license is named alongside it.
    - `inherited`: from the license file at `license_path`, in the nearest directory that has one.

    Otherwise the last four columns are null. Ties are broken by highest cosine, then by license and
    path in ascending order. Null or empty text has no notice, and a null path inherits nothing.
    Duplicate rows get the same result, other columns are ignored, and empty input yields no rows.
    """
    spark = files_df.sparkSession
    scratch = ScratchFolder(spark)
    path = col("row")[path_column]
    text = col("row")[text_column]
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    df = pack_with_unique_key(files_df, id_column).select(
        "key",
        path.alias("path"),
        is_license_file.alias("is_license_file"),
        text.alias("text"),
    )
    templates_df = (
        build_standard_templates(spark) if templates_df is None else templates_df
    )
    notices_df = scratch.store(
        _extract_notices(df).withColumn("digest", unhex(md5("notice")))
    )
    matches = Lookup.store(
        _find_best_matches(notices_df, templates_df, min_cosine, scratch), scratch
    )
    direct_matches_df = (
        matches.join(notices_df.drop("notice"), "digest")
        .withColumn("match", col("match").withField("is_fragment", col("is_fragment")))
        .groupBy("key")
        .agg(_best_match("match"))
    )

    fallback_match = when(
        col("is_license_file"), _match_struct(lit(UNRECOGNISED), lit(0.0))
    )
    df = scratch.store(
        df.drop("text")
        .join(direct_matches_df, "key", "left")
        .withColumn("match", coalesce("match", fallback_match))
        .withColumn("directory", _parent_directory(col("path")))
    )
    df = Lookup.store(_resolve_inherited_licenses(df, scratch), scratch).join(
        df, "directory", "left"
    )
    match = coalesce("match", "nearest.match")
    has_direct_match = col("match").isNotNull()
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_direct_match, "header")
        .when(match.isNotNull(), "inherited")
    )
    return df.select(
        col("key.id").alias(id_column),
        "path",
        match["license"].alias("license"),
        match["cosine"].alias("cosine"),
        origin.alias("origin"),
        when(has_direct_match, col("path"))
        .otherwise(col("nearest.path"))
        .alias("license_path"),
    )


def _extract_notices(df: DataFrame) -> DataFrame:
    """Return a row per `key` and `notice`: a block of legal sentences, a license file or a heading.

    Each sentence of a block is also emitted with `is_fragment` set, because copyright holders and
    references to other files would otherwise dilute a one-line license grant. License files are
    not split this way, since they often cite other licenses.
    """
    line_no = col("line_no")
    sentences = split("line", r"(?<=[.!?])\s+(?!\d)")
    legal_sentences = F.filter(
        sentences,
        lambda sentence: sentence.rlike(_LEGAL_KEYWORD_PATTERN)
        & ~sentence.rlike(_COPYRIGHT_LINE_PATTERN),
    )
    line_window = Window.partitionBy("key").orderBy("line_no")
    starts_block = coalesce(
        line_no - lag(line_no).over(line_window) > _NOTICE_GAP, lit(True)
    )
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    full_block = array(array_join("legal", " "))
    skip_fragments = col("is_license_file") | (size("legal") < 2)
    notices = when(skip_fragments, full_block).otherwise(
        concat(full_block, array_distinct("legal"))
    )
    blocks_df = (
        df.select("key", "is_license_file", lines)
        .where(col("line").rlike(f"(?i){_LEGAL_KEYWORD_PATTERN}"))
        .withColumn("line", lower("line"))
        .select("key", "is_license_file", "line_no", legal_sentences.alias("legal"))
        .withColumn("starts_block", starts_block)
        .withColumn("block", count_if("starts_block").over(line_window))
        .groupBy("key", "is_license_file", "block")
        .agg(sort_array(collect_list(struct("line_no", "legal"))).alias("lines"))
        .withColumn("legal", flatten("lines.legal"))
        .select("key", posexplode(notices).alias("place", "notice"))
        .select("key", "notice", (col("place") > 0).alias("is_fragment"))
    )
    text = lower("text")
    headings_and_text = explode(
        array_append(regexp_extract_all(text, lit(_HEADING_PATTERN), 0), text)
    )
    return blocks_df.union(
        df.where("is_license_file").select("key", headings_and_text, lit(False))
    )


def _find_best_matches(
    notices_df: DataFrame,
    templates: DataFrame,
    min_cosine: float,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the best template `match` for each notice `digest`, omitting unmatched notices."""
    templates = (
        templates.select("license", lower("text").alias("text")).dropna().distinct()
    )
    templates = Lookup.store(templates.withColumn("template", xxhash64("*")), scratch)

    def idf(doc_frequency: Column) -> Column:
        return log((1 + templates.count) / (1 + coalesce(doc_frequency, lit(0)))) + 1

    template_terms_df = _count_terms(templates.rows, "text", "template", "license")
    max_licenses_per_term = max(
        templates.rows.select("license").distinct().count() // 2, 1
    )
    is_distinctive = (count_distinct("license") <= max_licenses_per_term).alias(
        "is_telling"
    )
    term_stats = template_terms_df.groupBy("term").agg(
        count("*").alias("count"), is_distinctive
    )
    term_stats = Lookup.store(term_stats, scratch)

    def build_unit_vectors(
        terms_df: DataFrame, id_column: str, output_column: str
    ) -> DataFrame:
        weight = (1 + log("times")) * idf(col("count"))
        l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(id_column)))
        weighted_df = term_stats.join(terms_df, "term", "left").withColumn(
            output_column, weight / l2_norm
        )
        return weighted_df.drop("times", "count")

    inverted_index = Lookup.store(
        build_unit_vectors(template_terms_df, "template", "in_template"), scratch
    )
    distinct_notices_df = notices_df.select("digest", "notice").distinct()
    notice_vectors_df = build_unit_vectors(
        _count_terms(distinct_notices_df, "notice", "digest"), "digest", "in_notice"
    )
    cosine = F.round(F.sum(col("in_notice") * col("in_template")), 6)
    return (
        inverted_index.join(notice_vectors_df.drop("is_telling"), "term")
        .groupBy("digest", "template", "license")
        .agg(cosine.alias("cosine"), bool_or("is_telling").alias("is_telling"))
        .where(col("is_telling") & (col("cosine") >= min_cosine))
        .withColumn("match", _match_struct(col("license"), col("cosine")))
        .groupBy("digest")
        .agg(_best_match("match"))
    )


def _count_terms(df: DataFrame, text_column: str, *group_columns: str) -> DataFrame:
    """Count each unigram and bigram `term` per group, as `times`. `2.0` is a single token."""
    tokens = regexp_extract_all(text_column, lit(r"\d++(?:\.\d++)?|[\p{L}\d]++"), 0)
    tokens_df = df.select(*group_columns, tokens.alias("words"))
    next_tokens = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    return (
        tokens_df.select(
            *group_columns, explode(concat("words", bigrams)).alias("term")
        )
        .where(col("term").isNotNull())
        .groupBy(
            *group_columns, replace("term", lit("licenc"), lit("licens")).alias("term")
        )
        .agg(count("*").alias("times"))
    )


def _resolve_inherited_licenses(df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the `nearest` license file in each `directory` or its ancestors, if there is one."""
    license_files_df = (
        df.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(struct("match", "path")).alias("file"))
    )
    depths = sequence(lit(1), size(split("directory", "/")))
    ancestors_df = (
        df.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(depths))
        .withColumn("ancestor", expr("substring_index(directory, '/', depth)"))
    )
    return (
        Lookup.store(license_files_df, scratch)
        .join(ancestors_df, "ancestor")
        .groupBy("directory")
        .agg(max_by("file", "depth").alias("nearest"))
    )


def _parent_directory(path: Column) -> Column:
    """Return the normalized parent directory, or an empty string for the root.

    For example, `a/b/c`, `/a//b/c` and `./a/b/c` all yield `/a/b`.
    """
    normalized_path = regexp_replace(concat(lit("/"), path), r"/(\.?/)+", "/")
    return regexp_replace(normalized_path, r"/[^/]*\z", "")


def _match_struct(license_id: Column, cosine: Column) -> Column:
    """Build a match struct whose field order sorts better matches first."""
    return struct(
        license_id.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED).alias("grants_nothing"),
        lit(False).alias("is_fragment"),
        (1 - cosine).alias("distance"),
        license_id.alias("license"),
        cosine.alias("cosine"),
    )


def _best_match(match_column: str) -> Column:
    return F.min(match_column).alias(match_column)
