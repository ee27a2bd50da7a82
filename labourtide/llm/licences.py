"""Detect the licence of every file in a set of directory trees, without Python UDFs.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. A file without its own licence inherits one from the nearest ancestor directory with a licence file.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourtide.llm.batches import text_or_empty
from labourtide.llm.licence_templates import PROPRIETARY, TEMPLATES
from labourtide.llm.spans import let
from labourtide.llm.storage import Materializer, scratch_tables, store
from labourtide.operators.joins import join_lookup
from labourtide.session import create_small_dataframe

UNKNOWN = "unknown"
OUTPUT_COLUMNS = ["licence", "score", "origin", "licence_path"]

# Lines containing one of these ("keyword lines") are used to locate headers, which may also include other lines.
_LICENCE_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "rights reserved",
        "public domain",
        "creative commons",
        "cc by",
        "cc0",
    ),
    *(
        "permission",
        "distribut",
        "warrant",
        "liab",
        "merchantab",
        "software",
        "disclaim",
        "endorse",
    ),
)
_HEADER_GAP = 4
_LINE_BREAK = r"[ \t\r]*+\n[^\p{L}\p{N}\n]*+"
_KEYWORD_LINE_BREAKS = "|".join(
    f"(?<={keyword.split()[0]}){_LINE_BREAK}(?={keyword.split()[1]})"
    for keyword in _LICENCE_KEYWORDS
    if " " in keyword
)
# Matches consecutive comment lines, or the opening or closing delimiter of a block comment.
_COMMENT = r"""(?md)(?:^[ \t]*+(?:#|//|--|;|%|/?\*).*+\n?)++|^[ \t]*+(?:<!--|"{3})|(?:\*/|-->|"{3})[ \t\r]*+$"""
_PARAGRAPH_END = r"\n\s*\n"
_SENTENCE_END = r"""[.!?]["')*/ \t\r]*+\n|\n[^\p{L}\p{N}\n]*+\n"""
_LICENCE_FILE = r"(?i)^((un)?licen[sc]e|copying|copyright)([-_][a-z0-9-]+(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect each file's licence from its ``path`` and ``text``, adding ``OUTPUT_COLUMNS`` and dropping ``text``.

    ``licence`` is the closest match in ``templates`` and ``score`` is its cosine similarity. ``origin`` is
    ``header``, ``licence_file``, ``inherited`` or ``none``, and ``licence_path`` is the file that declares the
    licence. Paths must start with the repository name.

    Any block of lines with licence keywords marks a header, wherever it appears in the text. The enclosing comment
    block or paragraphs are scored, as are the keyword lines with and without their continuation lines. Keyword lines
    alone may omit the version or variant, so they never override the licence matched with their continuation lines.
    A licence file is scored on both its full text and its title. If neither matches, it and the files that inherit
    from it are ``unknown``. If a file or directory has several licences, the best match wins, with ties going to the
    name that sorts last.

    Null text is treated as empty. Files without a path are excluded from inheritance. Every input row produces an
    output row, including duplicates. Other columns pass through, except that existing output columns are replaced.
    """
    with scratch_tables(files.sparkSession) as materialize:
        scanned = materialize(_scan(files))
        blocks = scanned.select(
            "file", F.posexplode("notices").alias("place", "readings")
        )
        notices = blocks.select(
            "file", "place", F.posexplode("readings").alias("reading", "text")
        )
        notices = notices.withColumn("notice", F.md5("text"))
        matches = _match_templates(
            notices.select("notice", "text").distinct(), templates, materialize
        )
        matched_notices = join_lookup(
            notices.drop("text"),
            materialize(matches.filter(F.col("match.score") >= min_score)),
            ["notice"],
        )
        best_matches = materialize(_best_match_per_file(matched_notices))
        scored_files = materialize(
            scanned.drop("notices").join(best_matches, "file", "left")
        )
        resolved_files = join_lookup(
            scored_files,
            materialize(_resolve_inherited_licences(scored_files, materialize)),
            ["directory"],
            "left",
        )

        has_own_licence = F.col("is_licence_file") | F.col("own").isNotNull()
        result = F.when(has_own_licence, _licence_result()).otherwise(
            F.col("inherited")
        )
        origin = F.when(F.col("is_licence_file"), "licence_file").when(
            has_own_licence, "header"
        )
        origin = origin.when(result.isNotNull(), "inherited").otherwise("none")
        output_columns = map(
            Column.alias,
            [result["licence"], result["score"], origin, result["path"]],
            OUTPUT_COLUMNS,
        )
        return store(resolved_files.select("row.*", *output_columns))


def _scan(files: DataFrame) -> DataFrame:
    """Extract each ``file`` id, input ``row``, ``directory`` and candidate ``notices`` in one pass over the texts."""
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_licence_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENCE_FILE), F.lit(False)
    )
    title = F.split(
        F.regexp_replace(text_or_empty(), r"\A\s+", ""), r"\n[ \t\r]*\n", 2
    )[0]
    headers = let(
        F.regexp_replace(
            F.lower(text_or_empty()), rf"(?=\s)(?:{_KEYWORD_LINE_BREAKS})", " "
        ),
        _extract_headers,
    )
    return files.select(
        F.monotonically_increasing_id().alias("file"),
        F.struct("*").dropFields("text", *OUTPUT_COLUMNS).alias("row"),
        F.when(
            F.size(path_parts) > 0,
            F.array_join(F.slice(path_parts, 1, F.size(path_parts) - 1), "/"),
        ).alias("directory"),
        is_licence_file.alias("is_licence_file"),
        F.when(is_licence_file, F.array(F.array(text_or_empty()), F.array(title)))
        .otherwise(headers)
        .alias("notices"),
    )


def _has_licence_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in _LICENCE_KEYWORDS))


def _extract_headers(text: Column) -> Column:
    """Extract candidate notices from lowercased text: an array per keyword block and a singleton array per passage."""
    blocks = F.transform(
        let(F.split(text, "\n"), _extract_context_blocks), _build_notice_candidates
    )
    return F.when(
        _has_licence_keyword(text),
        F.concat(
            blocks,
            F.transform(
                _extract_licence_passages(text), lambda passage: F.array(passage)
            ),
        ),
    )


def _extract_licence_passages(text: Column) -> Column:
    """Extract comment blocks and paragraphs with a keyword, merging them unless two or more others lie in between."""
    masked_parts = F.transform(
        _parts(text, _PARAGRAPH_END),
        lambda part: F.when(_has_licence_keyword(part), part).otherwise(""),
    )
    return F.filter(
        F.split(F.array_join(masked_parts, "\n"), "\n{3,}"), _has_licence_keyword
    )


def _parts(text: Column, delimiter: str) -> Column:
    """Surround comments with blank lines, then split the text on the ``delimiter`` regex."""
    return F.split(F.regexp_replace(text, _COMMENT, "\n$0\n"), delimiter)


def _extract_context_blocks(lines: Column) -> Column:
    """Return each block of keyword lines with its context, which extends up to the adjacent blocks.

    Blocks are separated by at least ``_HEADER_GAP`` lines without a keyword.
    """

    def slice_blocks(keyword_line_numbers: Column) -> Column:
        block_ends = F.filter(
            keyword_line_numbers,
            lambda number, i: F.get(keyword_line_numbers, i + 1) - number > _HEADER_GAP,
        )
        block_starts = F.filter(
            keyword_line_numbers,
            lambda number, i: number - F.get(keyword_line_numbers, i - 1) > _HEADER_GAP,
        )
        bounds = F.array_prepend(block_ends, 0), F.array_append(
            block_starts, F.size(lines) + 1
        )
        return F.zip_with(
            *bounds,
            lambda prev_end, next_start: F.slice(
                lines, prev_end + 1, next_start - prev_end - 1
            ),
        )

    return let(
        F.array_compact(
            F.transform(
                lines, lambda line, i: F.when(_has_licence_keyword(line), i + 1)
            )
        ),
        slice_blocks,
    )


def _build_notice_candidates(lines: Column) -> Column:
    """Build three candidates: the keyword lines alone, each with the next line that has words, and in full sentences.

    These catch notices whose score would be diluted by the rest of a long paragraph.
    """

    def select_keyword_and_next_lines(text_lines: Column) -> Column:
        return F.filter(
            text_lines,
            lambda line, i: _has_licence_keyword(line)
            | _has_licence_keyword(F.get(text_lines, i - 1)),
        )

    with_continuations = let(
        F.filter(lines, lambda line: line.rlike(r"[\p{L}\p{N}]")),
        select_keyword_and_next_lines,
    )
    sentences = F.filter(
        _parts(F.array_join(lines, "\n"), _SENTENCE_END), _has_licence_keyword
    )
    return F.array(
        *(
            F.array_join(candidate, "\n")
            for candidate in (
                F.filter(lines, _has_licence_keyword),
                with_continuations,
                sentences,
            )
        )
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of the unigrams and bigrams in each ``text``."""

    def append_bigrams(words: Column) -> Column:
        return F.concat(
            words,
            F.transform(
                words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
            ),
        )

    normalized_text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(
        normalized_text, F.lit(r"[0-9]++(?:\.[0-9]++)*+|\p{L}++"), 0
    )
    terms = texts.select(
        *keys, F.explode(F.array_compact(let(words, append_bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.ln(F.count("*"))).alias("tf"))


def _match_templates(
    notices: DataFrame,
    templates: Mapping[str, Sequence[str]],
    materialize: Materializer,
) -> DataFrame:
    """Find the best proprietary and non-proprietary ``match`` for each ``notice`` by TF-IDF cosine similarity.

    Terms used by fewer licences have a higher IDF. Out-of-vocabulary terms, such as a copyright holder's name, have
    an IDF of 1, so they lower every score only slightly. The broadcast is safe because it has one row per term in
    ``templates``, a small mapping supplied by the caller.
    """
    template_rows = [
        (licence, *template)
        for licence, texts in templates.items()
        for template in enumerate(texts)
    ]
    templates_df = create_small_dataframe(
        notices.sparkSession, template_rows, "licence string, wording int, text string"
    )
    licences_per_term = F.size(
        F.collect_set("licence").over(Window.partitionBy("term"))
    )
    template_terms = _compute_term_frequencies(
        templates_df, "licence", "wording"
    ).withColumn("idf", 1 + F.ln(len(templates) / licences_per_term))
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    template_weight = tf_idf / F.sqrt(
        F.sum(tf_idf * tf_idf).over(Window.partitionBy("licence", "wording"))
    )
    postings = template_terms.withColumn("unit", template_weight).groupBy("term", "idf")
    postings = materialize(
        postings.agg(
            F.collect_list(F.struct("licence", "wording", "unit")).alias("postings")
        )
    )

    notice_terms = _compute_term_frequencies(
        notices.repartition("notice"), "notice"
    ).join(F.broadcast(postings), "term", "left")
    notice_weight = tf_idf / F.sqrt(
        F.sum(tf_idf * tf_idf).over(Window.partitionBy("notice"))
    )
    shared_terms = notice_terms.withColumn("own_unit", notice_weight).select(
        "notice", "own_unit", F.inline("postings")
    )
    cosine = F.round(F.sum(F.col("own_unit") * F.col("unit")), 6)
    similarities = shared_terms.groupBy("notice", "licence", "wording").agg(
        cosine.alias("score")
    )
    grants_rights = (F.col("licence") != PROPRIETARY).alias("grants")
    grouped = similarities.groupBy("notice", grants_rights)
    return grouped.agg(
        F.max(F.struct(grants_rights, "score", "licence")).alias("match")
    ).drop("grants")


def _best_match_per_file(matched_notices: DataFrame) -> DataFrame:
    """Select each file's best match as ``own``.

    Within a block, the keyword-only candidate determines the licence only if no candidate with more context does.
    """
    context_score = F.max(F.when(F.col("reading") > 0, F.col("match.score"))).alias(
        "fuller"
    )
    by_licence = matched_notices.repartition("file").groupBy(
        "file", "place", "match.licence"
    )
    by_block = by_licence.agg(F.max("match").alias("match"), context_score).groupBy(
        "file", "place"
    )
    block_matches = by_block.agg(
        F.max_by("match", F.struct("match.grants", "fuller", "match")).alias("match")
    )
    return block_matches.groupBy("file").agg(F.max("match").alias("own"))


def _licence_result() -> Column:
    licence = F.coalesce("own.licence", F.lit(UNKNOWN))
    return F.struct(
        F.col("own.score").alias("score"),
        licence.alias("licence"),
        F.col("row.path").alias("path"),
    )


def _resolve_inherited_licences(
    scored_files: DataFrame, materialize: Materializer
) -> DataFrame:
    """Resolve each directory's licence from its own licence file, or else from the nearest ancestor that has one."""
    directory_licences = scored_files.filter("is_licence_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    directory_licences = directory_licences.agg(
        F.max(_licence_result()).alias("verdict")
    )
    directories = materialize(scored_files.select("directory").dropna().distinct())
    depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(F.split("directory", "/"))))
    )
    ancestors = depths.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    nearest_licence = F.max_by("verdict", "depth").alias("inherited")
    return (
        join_lookup(ancestors, directory_licences, ["ancestor"])
        .groupBy("directory")
        .agg(nearest_licence)
    )
