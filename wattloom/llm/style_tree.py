"""Main-text extraction with site style trees (based on Yi, Liu and Li, 2003).

A host's pages are merged into one tree whose nodes are paths of block elements. Two entropies
measure how much a node varies across pages: *presentation* (its sequence of children) and
*content* (its lines of text). Template nodes have low entropy. For each page, extraction selects
the branch containing most of the site's variable text and prunes its low-importance subtrees.

Comments and rotating ads vary as much as articles do, and entropy is undefined for single-page
hosts, so branches whose markup identifies them as boilerplate also get zero importance.

The tree is built by aggregating per node, so no task has to hold all of a host's pages.
"""

from collections import ChainMap, Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from xxhash import xxh3_64_intdigest

from wattloom.llm.dom import PROSE_TAGS, TABLE_TAGS, Page
from wattloom.llm.texts import text_slices, sanitize_text
from wattloom.operators.skew import join_lookup
from wattloom.sources.scratch import materialize

MIN_IMPORTANCE = 0.3

# Tags and class/id/role keywords that indicate boilerplate. Headers count only outside articles.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer hidden masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe".split()
)

# Nodes on at least this fraction of a host's pages are joined to all its pages as one array, at most
# 100 times the size of an average page. Rarer nodes are joined only to the pages that contain them.
_COMMON_SHARE = 0.01

# Presentation entropy is weighted by 1 - _ATTENUATION**styles, so more styles give it more weight.
_ATTENUATION = 0.9

# The main branch must exceed this fraction of its parent's information score. Static text keeps a
# minimum weight so that a site of identical pages still has a main branch.
_MAIN_SHARE = 0.7
_MIN_WEIGHT = 0.05

_ROOT = 0
_SLICE_BYTES = 2**22


class _Node(NamedTuple):
    styles: int
    presentation: float
    content: float
    plain_chars: float


@dataclass
class _Branch:
    """Text statistics for a DOM subtree. ``usual`` is its mean non-link text length across pages."""

    chars: int = 0
    plain: int = 0
    usual: float = 0.0
    varying: float = 0.0
    has_title: bool = False

    @property
    def importance(self) -> float:
        return self.varying / self.chars if self.chars else 0.0

    @property
    def information(self) -> float:
        return self.usual * max(self.importance, _MIN_WEIGHT)


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Build style trees from ``url`` and ``html``, one row per ``host`` and recurring ``node``.

    ``styles`` counts the node's distinct child sequences, ``presentation`` and ``content`` are
    entropies normalized to [0, 1], and ``plain_chars`` is the mean length of its own non-link text.
    ``common`` is true if the node appears on at least 1% of the host's pages.
    """
    pages_df = pages.select(
        _host().alias("host"), sanitize_text("html").alias("html")
    ).filter("host != ''")
    schema = (
        "host string, node long, is_style boolean, feature long, pages long, plain long"
    )
    features_df = (
        pages_df.mapInArrow(_count_features, schema)
        .groupBy("host", "node", "is_style", "feature")
        .agg(F.sum("pages").alias("pages"), F.sum("plain").alias("plain"))
    )
    node_stats_df = features_df.groupBy("host", "node").agg(
        F.expr("sum(pages) FILTER (WHERE is_style) AS pages"),
        F.expr("count_if(is_style) AS styles"),
        F.expr("sum(pages * ln(pages)) FILTER (WHERE is_style) AS style_repeats"),
        F.expr("sum(plain) AS plain"),
        F.expr("sum(plain * ln(pages)) AS text_repeats"),
    )
    recurring_df = materialize(node_stats_df.filter("pages > 1"))
    host_counts_df = recurring_df.filter(F.col("node") == _ROOT).selectExpr(
        "host", "pages AS host_pages"
    )
    is_common = F.col("pages") >= _COMMON_SHARE * F.col("host_pages")
    return materialize(
        join_lookup(recurring_df, host_counts_df, ["host"])
        .withColumn("common", is_common)
        .selectExpr(
            "host",
            "node",
            "styles",
            "1 - style_repeats / (pages * ln(pages)) AS presentation",
            "1 - text_repeats / (greatest(plain, 1) * ln(pages)) AS content",
            "plain / pages AS plain_chars",
            "common",
        )
    )


def extract_main_text(
    pages: DataFrame, trees: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page, with one line per block.

    Null ``html`` yields empty text. Pages without a style tree (e.g. with a null ``url``) are scored
    on their own link density, text length and markup. Duplicate rows are preserved.
    """

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["html"], _SLICE_BYTES):
                chunk, texts = batch[row_slice], []
                for (page, common_nodes), rare_nodes in zip(
                    _parse_pages_with_nodes(chunk), chunk["rare_nodes"]
                ):
                    nodes = (
                        ChainMap(common_nodes, _index_by_path(rare_nodes))
                        if rare_nodes.is_valid
                        else common_nodes
                    )
                    texts.append(_main_text(page, nodes, min_importance))
                text_array = pa.array(texts, chunk["html"].type)
                yield chunk.select(["page_id", "url"]).append_column("text", text_array)

    pages_df = pages.select(
        "page_id", "url", _host().alias("host"), sanitize_text("html").alias("html")
    )
    entry = F.struct("node", *_Node._fields).alias("entry")
    entries_df = trees.select("host", "node", "common", entry)
    common_df = entries_df.filter("common")
    host_nodes_df = common_df.groupBy("host").agg(
        F.collect_list("entry").alias("nodes")
    )
    n_common = common_df.count()

    def with_common_nodes(df: DataFrame) -> DataFrame:
        return join_lookup(df, host_nodes_df, ["host"], "left", size=n_common)

    enriched_df = with_common_nodes(
        _with_rare_nodes(pages_df, entries_df.filter("NOT common"), with_common_nodes)
    )
    return enriched_df.mapInArrow(
        extract_text, pages_df.selectExpr("page_id", "url", "html AS text").schema
    )


def _with_rare_nodes(
    pages: DataFrame, rare_nodes: DataFrame, with_common_nodes: Callable
) -> DataFrame:
    """Add a ``rare_nodes`` column, parsing only the pages of hosts that have rare nodes."""
    hosts_df = materialize(rare_nodes.select("host").distinct())
    if hosts_df.isEmpty():
        null_array = F.lit(None).cast(ArrayType(rare_nodes.schema["entry"].dataType))
        return pages.withColumn("rare_nodes", null_array)
    keyed_df = pages.withColumn("digest", F.unhex(F.sha2("html", 256)))
    candidates_df = with_common_nodes(join_lookup(keyed_df, hosts_df, ["host"]))
    schema = "host string, digest binary, paths array<long>"
    uncommon_paths_df = materialize(
        candidates_df.mapInArrow(_find_uncommon_paths, schema)
    )
    exploded_df = uncommon_paths_df.select(
        "host", "digest", F.explode("paths").alias("node")
    )
    matched_df = materialize(
        join_lookup(exploded_df, rare_nodes, ["host", "node"]).distinct()
    )
    page_nodes_df = matched_df.groupBy("host", "digest").agg(
        F.collect_list("entry").alias("rare_nodes")
    )
    return join_lookup(
        keyed_df, page_nodes_df, ["host", "digest"], "left", size=matched_df.count()
    )


def _find_uncommon_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's path hashes that are not among its host's common nodes."""
    for batch in batches:
        for row_slice in text_slices(batch["html"], _SLICE_BYTES):
            chunk = batch[row_slice]
            paths = [
                set(_hash_paths(page)).difference(common_nodes)
                for page, common_nodes in _parse_pages_with_nodes(chunk)
            ]
            paths_array = pa.array(paths, pa.list_(pa.int64()))
            yield chunk.select(["host", "digest"]).append_column("paths", paths_array)


def _parse_pages_with_nodes(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Page, dict[int, _Node]]]:
    """Yield each row's parsed page together with its host's common nodes."""
    nodes_by_host = {}
    for host, html, nodes in zip(
        batch["host"].to_pylist(), batch["html"], batch["nodes"]
    ):
        if host not in nodes_by_host:
            nodes_by_host[host] = _index_by_path(nodes)
        yield Page(html.as_py()), nodes_by_host[host]


def _index_by_path(nodes: pa.ListScalar) -> dict[int, _Node]:
    return {node.pop("node"): _Node(**node) for node in nodes.as_py() or ()}


def _host() -> Column:
    host_pattern = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.lower(F.regexp_extract(sanitize_text("url"), host_pattern, 1))


def _digest(data: bytes, seed: int = 0) -> int:
    return xxh3_64_intdigest(data, seed) >> 1


def _hash_paths(page: Page) -> list[int]:
    """Return each element's path hash, which identifies its style tree node.

    Sibling containers with the same label are distinguished by position, whereas sibling prose
    blocks with the same label share a node.
    """
    paths, sibling_counts = [_ROOT], Counter()
    for element in page.elements[1:]:
        segment = element.label
        if element.tag not in PROSE_TAGS:
            sibling_counts[element.parent, segment] += 1
            segment = f"{segment} {sibling_counts[element.parent, segment]}"
        paths.append(_digest(segment.encode(), paths[element.parent]))
    return paths


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages containing each style and text line per node, ignoring digits in lines."""
    for batch in batches:
        for row_slice in text_slices(batch["html"], _SLICE_BYTES):
            page_counts, plain_chars = Counter(), Counter()
            for host, html in zip(
                batch["host"][row_slice].to_pylist(),
                batch["html"][row_slice].to_pylist(),
            ):
                page = Page(html)
                paths, styles = _hash_paths(page), defaultdict(list)
                for path, element in zip(paths, page.elements):
                    styles[path] += [
                        page.elements[child].label for child in element.children
                    ]
                seen = {
                    (host, p, True, _digest(" ".join(s).encode()))
                    for p, s in styles.items()
                }
                for line in page.lines:
                    line_hash = _digest(
                        line.text.encode().translate(None, b"0123456789")
                    )
                    seen.add(key := (host, paths[line.element], False, line_hash))
                    plain_chars[key] += line.plain
                page_counts.update(seen)
            columns = zip(
                *((*key, count, plain_chars[key]) for key, count in page_counts.items())
            )
            names = ["host", "node", "is_style", "feature", "pages", "plain"]
            yield pa.record_batch([pa.array(column) for column in columns], names)


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag elements whose markup indicates boilerplate.

    Wrappers containing an ``h1`` or ``main`` element and most of the non-link text are exempt.
    """
    plain_chars = [0] * len(page.elements)
    has_title_or_main = [element.tag in ("h1", "main") for element in page.elements]
    for line in page.lines:
        plain_chars[line.element] += (
            0 if page.elements[line.element].tag == "h1" else line.plain
        )
    for index in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[index].parent
        plain_chars[parent] += plain_chars[index]
        has_title_or_main[parent] |= has_title_or_main[index]

    is_boilerplate, in_article = [False], [False]
    for index, element in enumerate(page.elements[1:], 1):
        in_article.append(
            in_article[element.parent] or element.tag in ("article", "main")
        )
        has_marker = (
            element.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(element.names)
            or ("header" in (element.tag, *element.names) and not in_article[index])
        )
        is_boilerplate.append(
            has_marker
            and not (
                has_title_or_main[index] and 2 * plain_chars[index] > plain_chars[0]
            )
        )
    return is_boilerplate


def _score_branches(page: Page, style_tree: Mapping[int, _Node]) -> list[_Branch]:
    """Score subtrees bottom-up by length-weighted content entropy, boosted by presentation entropy."""
    paths = _hash_paths(page)
    is_boilerplate = _flag_boilerplate(page)
    branches = [_Branch(has_title=element.tag == "h1") for element in page.elements]
    plain_chars_by_path = Counter()
    for line in page.lines:
        plain_chars_by_path[paths[line.element]] += line.plain
    for line in page.lines:
        branch = branches[line.element]
        path = paths[line.element]
        node = style_tree.get(path) or _Node(1, 0.0, 1.0, plain_chars_by_path[path])
        branch.chars += len(line.text)
        branch.plain += line.plain
        branch.varying += line.plain * node.content
        branch.usual += (
            line.plain * node.plain_chars / max(plain_chars_by_path[path], 1)
        )

    for index in range(len(branches) - 1, 0, -1):
        if is_boilerplate[index]:
            branches[index] = _Branch()
        branch, element = branches[index], page.elements[index]
        if element.children and (node := style_tree.get(paths[index])):
            presentation_boost = (1 - _ATTENUATION**node.styles) * node.presentation
            branch.varying += presentation_boost * (branch.plain - branch.varying)
        parent = branches[element.parent]
        parent.chars += branch.chars
        parent.plain += branch.plain
        parent.varying += branch.varying
        parent.usual += branch.usual
        parent.has_title |= branch.has_title
    return branches


def _find_main_path(page: Page, branches: list[_Branch]) -> list[int]:
    """Return the element indices on the path from the body to the main branch."""
    main_path = [0]
    while (
        element := page.elements[main_path[-1]]
    ).children and element.tag != "article":
        children = [branches[child] for child in element.children]
        best_child = max(
            element.children, key=lambda child: branches[child].information
        )
        direct_chars = branches[main_path[-1]].usual - sum(
            child.usual for child in children
        )
        total_information = direct_chars + sum(child.information for child in children)
        is_dominant = branches[best_child].information > _MAIN_SHARE * total_information
        if not is_dominant or page.elements[best_child].tag in PROSE_TAGS:
            break
        main_path.append(best_child)
    return main_path


def _main_text(
    page: Page, style_tree: Mapping[int, _Node], min_importance: float
) -> str:
    branches = _score_branches(page, style_tree)
    main_path = _find_main_path(page, branches)
    main_child_by_parent = dict(zip(main_path, main_path[1:]))
    main_branch = branches[main_path[-1]]
    keep_mask = [True]
    for index, element in enumerate(page.elements[1:], 1):
        branch = branches[index]
        main_child = main_child_by_parent.get(element.parent)
        if main_child is None:
            # Keep prose and tables even if they repeat, unless they are direct children of the body.
            is_text_block = element.label in PROSE_TAGS or element.label in TABLE_TAGS
            is_important = branch.importance >= min_importance * main_branch.importance
            should_keep = is_important or (is_text_block and element.parent > 0)
        else:
            # Off the main path, only titles, lead paragraphs and continuation sections qualify.
            is_continuation = element.label == page.elements[main_child].label != "div"
            is_lead = element.tag in PROSE_TAGS and element.parent > 0
            is_related = branch.has_title or is_lead or is_continuation
            should_keep = index == main_child or (
                is_related and branch.importance >= min_importance
            )
        keep_mask.append(keep_mask[element.parent] and branch.chars > 0 and should_keep)
    lines = (
        line
        for line in page.lines
        if keep_mask[line.element] and line.element not in main_child_by_parent
    )
    return "\n".join(line.text for line in lines)
