"""Extract article text from web pages by inferring each host's template.

Tokens generated by the same part of a template have equal counts on every page, so each host's
tokens are grouped by occurrence vector. A frequent group is a valid equivalence class if its tokens
appear in the same order on all pages and it is nested in a single outer class. The nested valid
classes form the template, and the gaps between them are the slots that hold page-specific data
(Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003).

Occurrence vectors are stored as hashes that support partial aggregation, so the pages of a large
host are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.batches import split_batches
from wardlake.llm.frames import (
    passthrough_col,
    select_with_passthrough,
    restore_passthrough,
    eager_shuffle_cleanup,
    sanitize_text,
)
from wardlake.llm.html_slots import DOMINANT_SHARE, Slot, Template, extract_article_text
from wardlake.llm.html_tokens import HEADINGS, Page
from wardlake.operators.relational import prepare_skew_join_lookup
from wardlake.runtime import materialize_and_clean_up, materialize

_OCCURRENCE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "token": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "positions": pa.list_(pa.int32()),
        "chars": pa.int64(),
        "link_chars": pa.int64(),
    }
)

# Tags that can contain a record, and tags whose text does not count as a record field.
_RECORD_TAGS = ("article", "div", "li", "section")
_NON_FIELD_TAGS = (*sorted(HEADINGS), "dd", "dt", "figcaption", "td", "th")


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Infer one template row per URL `host`, with its `elements` and `fixed` text tokens.

    Each element has a `token`, `parent`, `tag`, `class_id`, `outer_class` and `slot`. The two class
    fields are null unless the class is valid. A token is frequent if it appears on at least a
    `min_share` fraction of the host's pages, which limits a template to the token count of
    `1 / min_share` average pages. Text tokens must also appear on at least `min_pages` pages. Pages
    without a host are grouped together as one additional host.
    """

    def build_templates() -> DataFrame:
        pages_with_id = pages.select(
            _extract_host(), sanitize_text("html"), F.monotonically_increasing_id()
        )
        occurrences = pages_with_id.mapInArrow(
            _list_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA)
        )
        occurrences = materialize(occurrences)
        tokens = materialize(_find_frequent_tokens(occurrences, min_pages, min_share))
        classes = _find_valid_equivalence_classes(occurrences, tokens)
        return _assemble_templates(tokens.join(classes, ["host", "vector"], "left"))

    with eager_shuffle_cleanup(pages.sparkSession):
        return materialize_and_clean_up(pages.sparkSession, build_templates)


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from each row's `html`.

    The article is the container whose slots hold the most page-specific prose, plus its headline.
    It excludes fixed template text, link lists, trailing records, and anything marked up as a menu,
    header, footer, sidebar, notice, advert, form or comment. Character references are decoded,
    whitespace is collapsed, and text blocks are joined with a single space.

    If the host has no template, extraction uses only the page itself. Null or empty HTML, or a page
    without an article, yields an empty string. Ties go to the earlier container. Duplicate rows are
    processed independently.
    """
    joined = select_with_passthrough(pages, _extract_host()).join(
        templates, "host", "left"
    )
    extract_udf = F.arrow_udf(_extract_articles, "string")
    html = F.make_valid_utf8(passthrough_col("html"))
    text = extract_udf(html, "host", "elements.token", "elements.slot", "fixed")
    return restore_passthrough(joined.withColumn("text", text), "text")


def _extract_articles(
    markup: pa.Array,
    hosts: pa.Array,
    tokens: pa.Array,
    slots: pa.Array,
    fixed: pa.Array,
) -> pa.Array:
    templates, texts = {}, []
    for row, host in enumerate(hosts.to_pylist()):
        if host not in templates:
            token_slots = zip(tokens[row].as_py() or (), slots[row].as_py() or ())
            slots_by_token = {token: Slot(**slot) for token, slot in token_slots}
            templates[host] = Template(
                slots_by_token, frozenset(fixed[row].as_py() or ())
            )
        texts.append(
            extract_article_text(Page(markup[row].as_py() or ""), templates[host])
        )
    return pa.array(texts, pa.string())


def _extract_host() -> Column:
    host = F.regexp_extract(
        sanitize_text("url"), r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#]*)", 1
    )
    return F.lower(host).alias("host")


def _list_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and token.

    Text tokens have a null `tag`. An element's character counts cover only its direct text.
    """
    for batch in split_batches(batches, "html"):
        rows = []
        for host, html, page_id in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            page, rows_by_token = Page(html), {}
            for node in (*page.elements, *page.texts):
                if node.token not in rows_by_token:
                    rows_by_token[node.token] = {
                        "host": host,
                        "page": page_id,
                        "token": node.token,
                        "parent": node.parent and node.parent.token,
                        "tag": getattr(node, "tag", None),
                        "positions": [],
                        "chars": 0,
                        "link_chars": 0,
                    }
                rows_by_token[node.token]["positions"].append(node.position)
            for text in page.texts:
                for row in (
                    rows_by_token[text.token],
                    rows_by_token[text.parent.token],
                ):
                    row["chars"] += len(text.wording)
                    row["link_chars"] += text.link_chars
            rows += rows_by_token.values()
        yield pa.RecordBatch.from_pylist(rows, _OCCURRENCE_SCHEMA)


def _find_frequent_tokens(
    occurrences: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each host's frequent tokens with their hashed occurrence `vector`.

    `distinct_chars` is the length of a text token, or the total length of an element's distinct
    texts.
    """
    count = F.size("positions")
    length = (F.col("chars") / count).cast("long")
    tokens = occurrences.groupBy("host", "token", "parent", "tag").agg(
        F.bit_xor(F.xxhash64("page", count)).alias("vector"),
        F.count("*").alias("support"),
        F.avg(count).alias("count"),
        (F.min(count) < F.max(count)).alias("repeated"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
        F.max(length).alias("length"),
    )
    tokens = tokens.where(F.col("tag").isNotNull() | (F.col("support") >= min_pages))
    roots = occurrences.where(F.col("parent").isNull())
    page_counts = prepare_skew_join_lookup(
        roots.groupBy("host").agg(F.count("*").alias("pages"))
    )
    tokens = tokens.join(page_counts, "host").where(
        F.col("support") >= min_share * F.col("pages")
    )

    texts = occurrences.where(F.col("tag").isNull())
    texts = texts.select("host", "parent", "token", length.alias("length")).distinct()
    text_lengths = texts.groupBy("host", F.col("parent").alias("token")).agg(
        F.sum("length").alias("held")
    )
    tokens = tokens.join(text_lengths, ["host", "token"], "left")
    return tokens.withColumn("distinct_chars", F.coalesce("held", "length")).drop(
        "held", "length"
    )


def _find_valid_equivalence_classes(
    occurrences: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return `class_id` and `outer_class` for each `vector` whose tokens are ordered and nested."""
    members = occurrences.join(
        tokens.select("host", "token", "vector"), ["host", "token"]
    )
    token_positions = F.transform(
        "positions", lambda position: F.struct(position.alias("at"), "token")
    )
    sequence = F.sort_array(F.flatten(F.collect_list(token_positions)))["token"]
    page_sequences = members.groupBy("host", "vector", "page").agg(
        sequence.alias("sequence")
    )
    page_sequences = page_sequences.withColumn("order", F.array_distinct("sequence"))
    num_repeats = (F.size("sequence") / F.size("order")).cast("int")
    is_periodic = F.bool_and(
        F.flatten(F.array_repeat("order", num_repeats)) == F.col("sequence")
    )
    same_order = F.min(F.xxhash64("order")) == F.max(F.xxhash64("order"))
    ordered = page_sequences.groupBy("host", "vector").agg(
        (is_periodic & same_order).alias("ordered")
    )

    parents = tokens.selectExpr("host", "token AS parent", "vector AS parent_vector")
    outer = F.nullif("parent_vector", "vector")
    nested = tokens.join(parents, ["host", "parent"], "left").groupBy("host", "vector")
    nested = nested.agg(
        F.min(outer).alias("outer_class"),
        F.min(outer).eqNullSafe(F.max(outer)).alias("nested"),
    )
    valid = ordered.join(nested, ["host", "vector"]).where(
        F.col("ordered") & F.col("nested")
    )
    return valid.select(
        "host", "vector", F.col("vector").alias("class_id"), "outer_class"
    )


def _assemble_templates(tokens: DataFrame) -> DataFrame:
    """Aggregate each host's frequent tokens into a template. The token count per host is bounded."""
    tag = F.col("tag")
    chars = F.col("chars")
    link_chars = F.col("link_chars")
    is_text = tag.isNull()
    is_valid = F.col("class_id").isNotNull()
    element_token = F.when(is_text, F.col("parent")).otherwise(F.col("token"))
    class_window = Window.partitionBy("host", "vector")
    element_window = Window.partitionBy("host", element_token)

    def sum_total_and_frequent(metric: Column) -> tuple[Column, Column]:
        parts = (
            F.when(condition, metric).otherwise(0) for condition in (~is_text, is_text)
        )
        return tuple(F.sum(part).over(element_window) for part in parts)

    # Text is fixed if it always co-occurs with an element, or is one of an element's few values.
    # Count each distinct text once, or duplicates of an article could make its slot look fixed.
    total_chars, frequent_chars = sum_total_and_frequent(F.col("distinct_chars"))
    occurs_with_element = is_valid & F.bool_or(~is_text).over(class_window)
    total_prose, frequent_prose = sum_total_and_frequent(chars - link_chars)
    num_fields = F.count_if(~tag.isin(*_NON_FIELD_TAGS) & (chars > 0)).over(
        class_window
    )
    slot = F.struct(
        "count",
        ((total_prose - frequent_prose) / F.col("support")).alias("prose"),
        "repeated",
        (
            is_valid & F.col("repeated") & tag.isin(*_RECORD_TAGS) & (num_fields > 1)
        ).alias("record"),
        ((chars > 0) & (link_chars >= DOMINANT_SHARE * chars)).alias("linked"),
    )
    classified = tokens.repartition("host").withColumns(
        {
            "slot": slot,
            "fixed": is_text
            & (occurs_with_element | (frequent_chars >= DOMINANT_SHARE * total_chars)),
        }
    )
    element = F.struct("token", "parent", "tag", "class_id", "outer_class", "slot")
    return classified.groupBy("host").agg(
        F.collect_list(F.when(~is_text, element)).alias("elements"),
        F.collect_list(F.when(F.col("fixed"), F.col("token"))).alias("fixed"),
    )
