"""Extract the main text of web pages using a wrapper (template model) inferred from all pages of the same host.

A wrapper records which text repeats on every page, which elements are link lists, and where prose usually appears.
This locates the article even when it is short and the markup provides no hints.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property, lru_cache, reduce
from itertools import batched, chain, groupby, pairwise, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    expr,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cellcast.llm.execution import (
    map_batches,
    map_texts,
    quoted_col,
    sanitised_text,
    slice_batch,
)
from cellcast.llm.html_tokens import (
    HEADINGS,
    PROSE_TAGS,
    TEXT,
    Element,
    ContentHint,
    parse_page,
)
from cellcast.llm.wrappers import COMMON_FRACTION, Wrapper
from cellcast.operators.lookups import Lookup, join_lookups, measure_bytes
from cellcast.runtime import materialize, get_shuffle_partitions

_WRAPPERS_SCHEMA = "host string, wrapper string"
_LAYOUTS_TYPE = "array<struct<path long, layout long, pages long>>"
_PARTIALS_SCHEMA = (
    f"{_WRAPPERS_SCHEMA}, path array<long>, pages array<long>, layouts {_LAYOUTS_TYPE}"
)

# Bytes of HTML that a task processes at a time when inferring partial wrappers.
_INFERENCE_SLICE_BYTES = 8 * 2**20

# Number of salt buckets for the first merge of partial wrappers, which spreads a large host across many tasks.
_MERGE_GROUPS = 1024

# Wrappers above this size are not joined to every page, but sent once per shard of about this many pages or more.
_INLINE_WRAPPER_BYTES = 2**16
_PAGES_PER_SHARD = 1000

# Score multiplier for elements that contain a headline or are marked up as the article.
_LANDMARK_WEIGHT = 4

# Thresholds for classifying an element as a link list, a record list, an article body, or too long to be a notice.
_LINK_DENSITY_THRESHOLD = 0.6
_RECORDS_PER_LIST = 1.5
_BODY_FRACTION = 2 / 3
_LONG_NOTICE_LENGTH = 500

# An element continues the article if its prose score reaches this fraction of the best same-key sibling's score.
_CONTINUATION_FRACTION = 0.5

# If the same kind of prose precedes the selected child on this many levels, treat it as one text nested by unclosed tags.
_NESTED_TEXT_LEVELS = 3


class ArticleExtractor:
    """Extracts articles using a single wrapper."""

    def __init__(self, wrapper: Wrapper):
        repeating = wrapper.repeating()
        self.wrapper = wrapper
        self.repeating = repeating
        self.fullest_child = cache(Wrapper.fullest_child)
        self.expected = cache(
            lambda node: node.expected() | node.usual_places(repeating)
        )

    def article(self, page: str) -> str:
        """Return the article text of a page, one block per line."""
        return _MatchedPage(parse_page(page), self).article()


class _MatchedPage:
    """A page whose elements are mapped to wrapper slots: by fixed position if the expression has one, else by key."""

    def __init__(self, root: Element, extractor: ArticleExtractor):
        self._root = root
        self._site = extractor
        self._wrapper = extractor.wrapper
        self._pooled = extractor.wrapper.slots(root)
        self._places = extractor.wrapper.places(root, extractor.expected)
        self._slots = self._pooled | self._places
        self._template_chars = cache(Wrapper.template_chars)
        self._prose = {}
        self._copied = set()
        holds_copies = cache(Wrapper.holds_copies)
        for element in reversed(self._places):
            pooled_slot = self._pooled[element]
            is_duplicate = holds_copies(pooled_slot) and pooled_slot.always_has(
                element.text
            )
            if is_duplicate or not self._copied.isdisjoint(element.children):
                self._copied.add(element)
        for element in reversed(self._slots):
            self._prose[element] = self._usual_prose(element)

    def article(self) -> str:
        path, headline = [self._root], []
        while isinstance(content := self._part_with_article(path[-1]), Element):
            path.append(content)
        preceding = [
            parent.children[: parent.children.index(child)]
            for parent, child in pairwise(path)
        ]
        level = self._start_of_nested_text(preceding)
        element, content = path[level], (
            path[level].children if level < len(preceding) else content
        )
        for siblings, child in zip(preceding[:level], path[1 : level + 1], strict=True):
            for sibling in siblings:
                if "h1" in sibling.landmarks - child.landmarks and sibling.hint is None:
                    headline = list(self._blocks(sibling, only_headings=True))
        is_whole_page = element.tag in ("html", "body")
        children = [
            child
            for child in content
            if not (is_whole_page and child.hint is ContentHint.HEADER)
        ]
        while len(children) > 1 and self._is_appendix(children[-1], element):
            children.pop()
        return "\n".join(
            [*headline, *(block for child in children for block in self._blocks(child))]
        )

    def _start_of_nested_text(self, preceding: list[list[Element]]) -> int:
        """Return the first level whose ``preceding`` siblings hold a kind of prose that recurs below, else the last."""
        groups = (
            [group[0] for group in self._by_key(siblings) if self._group_prose(group)]
            for siblings in preceding
        )
        kinds = [
            {node.tag if node.tag in PROSE_TAGS else node.key for node in level}
            for level in groups
        ]
        recurring = {
            kind
            for kind, count in Counter(chain(*kinds)).items()
            if count >= _NESTED_TEXT_LEVELS
        }
        return next(
            (
                level
                for level, level_kinds in enumerate(kinds)
                if level_kinds & recurring
            ),
            len(preceding),
        )

    def _is_furniture(self, element: Element) -> bool:
        """Check for boilerplate. Content can override class names, which are misleading on page-level containers."""
        if element.hint is not ContentHint.SUSPECT:
            return element.hint is ContentHint.FURNITURE
        avg_chars = self._slots[element].chars / self._slots[element].pages
        ratio = avg_chars * self._wrapper.pages / max(self._wrapper.chars, 1)
        is_container = (
            ratio > 0.5
            if "h1" in element.landmarks
            else ratio > 0.9 and avg_chars > _LONG_NOTICE_LENGTH
        )
        return not is_container and "main" not in element.landmarks

    def _is_appendix(self, element: Element, article: Element) -> bool:
        """Check whether a trailing element is boilerplate or a record list (e.g. comments), not the article body."""
        wrapper = self._pooled[element]
        child_slots = self._site.fullest_child(wrapper) | {
            child.key: self._pooled[child] for child in element.children
        }
        key, largest = max(
            child_slots.items(),
            key=lambda item: (item[1].chars, item[0]),
            default=("", wrapper),
        )
        is_record_list = (
            key.startswith(("div", "article"))
            and largest.matches > _RECORDS_PER_LIST * largest.parents
        )
        return (
            is_record_list
            and wrapper.chars < _BODY_FRACTION * self._pooled[article].chars
        ) or self._is_furniture(element)

    def _part_with_article(self, element: Element) -> Element | list[Element]:
        """Return the single child that contains the article, or the list of children that it spans."""
        if element.tag == "article":
            return element.children
        groups = self._by_key(
            child for child in element.children if child.hint is not ContentHint.HEADER
        )
        prose_groups = [
            group
            for group in groups
            if group[0].tag in PROSE_TAGS or group[0].tag == TEXT
        ]
        layout_groups = [
            group
            for group in groups
            if group[0].tag not in PROSE_TAGS and group[0].tag != TEXT
        ]
        if not layout_groups:
            return element.children

        def score_group(group: list[Element]) -> float:
            weight = (
                _LANDMARK_WEIGHT
                if any(node.landmarks and node.tag != "h1" for node in group)
                else 1
            )
            return weight * self._group_prose(group)

        candidates = (
            max(layout_groups, key=score_group)
            if len(layout_groups) > 1
            else layout_groups[0]
        )
        has_headline = any(
            group[0].tag == "h1" and score_group(group) for group in prose_groups
        )
        if (
            has_headline
            and element.tag not in ("html", "body")
            and not candidates[0].landmarks
        ):
            return element.children
        if prose_groups and sum(map(score_group, prose_groups)) > score_group(
            candidates
        ):
            return element.children
        if len(candidates) > 1:
            candidates = [
                node for node in candidates if (node, False) in self._with_blocks
            ] or candidates
        excluded = self._margins(candidates)
        candidates = [node for node in candidates if node not in excluded]
        largest = max(candidates, key=lambda node: node.chars)
        is_dominant = "h1" in largest.landmarks and 2 * largest.chars > sum(
            node.chars for node in candidates
        )
        if len(candidates) == 1 or (is_dominant and largest.tag != "section"):
            return largest
        return [child for child in element.children if child not in excluded]

    def _margins(self, siblings: list[Element]) -> set[Element]:
        """Return the same-key siblings at fixed positions before and after those that usually contain the article."""
        best_sibling = max(siblings, key=self._prose.get)
        fixed_slot = self._places.get(best_sibling)
        if (
            fixed_slot is None
            or best_sibling in self._copied
            or fixed_slot.may_be_paragraph(self._site.repeating)
        ):
            return set()

        def is_content(element: Element) -> bool:
            is_landmark_or_heading = element.landmarks or all(
                child.tag in HEADINGS for child in element.children
            )
            has_enough_prose = (
                self._prose[element]
                >= _CONTINUATION_FRACTION * self._prose[best_sibling]
            )
            return (
                bool(is_landmark_or_heading)
                or has_enough_prose
                or element in self._copied
            )

        content_indices = [
            index for index, sibling in enumerate(siblings) if is_content(sibling)
        ]
        return {*siblings[: content_indices[0]], *siblings[content_indices[-1] + 1 :]}

    def _by_key(self, siblings: Iterable[Element]) -> list[list[Element]]:
        by_key = {}
        for sibling in siblings:
            if not self._is_furniture(sibling):
                by_key.setdefault(sibling.key, []).append(sibling)
        return list(by_key.values())

    def _group_prose(self, siblings: list[Element]) -> float:
        """Score same-key siblings, once per slot: their sum discounted like records, or the best score if higher."""
        by_slot = {
            self._slots[node]: self._prose[node]
            for node in sorted(siblings, key=lambda node: node.chars)
        }
        return max(*by_slot.values(), sum(by_slot.values()) / math.sqrt(len(by_slot)))

    def _usual_prose(self, element: Element) -> float:
        """Score an element by mean non-template, non-link text per page, discounting records such as comments."""
        wrapper = self._slots[element]
        if element.tag == TEXT:
            template_chars = (
                0 if element in self._copied else self._template_chars(wrapper)
            )
            return (
                max(wrapper.chars - wrapper.link_chars - template_chars, 0)
                / wrapper.pages
            )
        if not element.children:
            return (wrapper.chars - wrapper.link_chars) / wrapper.pages
        total = sum(map(self._group_prose, self._by_key(element.children)))
        return (
            total
            if element.tag in PROSE_TAGS
            else total / math.sqrt(wrapper.matches / wrapper.parents)
        )

    def _is_template(self, element: Element) -> bool:
        slots = (
            ()
            if element in self._copied
            else {self._slots[element], self._pooled[element]}
        )
        return any(
            self._template_chars(slot) and slot.always_has(element.text)
            for slot in slots
        )

    def _is_block(self, element: Element, only_headings: bool) -> bool:
        return (
            element.tag == TEXT and not only_headings and not self._is_template(element)
        )

    def _children_to_read(
        self, element: Element, only_headings: bool
    ) -> list[tuple[Element, bool]]:
        wrapper = self._slots[element]
        is_list = element.tag not in PROSE_TAGS or element.tag in ("ul", "ol")
        is_link_list = (
            is_list
            and not element.landmarks
            and wrapper.link_chars > _LINK_DENSITY_THRESHOLD * wrapper.chars
        )
        if is_link_list or self._is_furniture(element):
            return []
        only_headings = (
            only_headings or element.hint is ContentHint.HEADER
        ) and element.tag not in HEADINGS
        return [(child, only_headings) for child in element.children]

    def _blocks(self, element: Element, only_headings: bool = False) -> Iterator[str]:
        stack = [(element, only_headings)]
        while stack:
            element, only_headings = stack.pop()
            if element.children:
                stack += reversed(self._children_to_read(element, only_headings))
            elif self._is_block(element, only_headings):
                yield element.text

    @cached_property
    def _with_blocks(self) -> set[tuple[Element, bool]]:
        """The argument pairs for which :meth:`_blocks` yields text, computed in one pass regardless of page depth."""
        non_empty = set()
        for state in product(reversed(self._slots), (False, True)):
            if self._is_block(*state) or not non_empty.isdisjoint(
                self._children_to_read(*state)
            ):
                non_empty.add(state)
        return non_empty


def _extract_host(url_col: str) -> Column:
    return lower(
        regexp_extract(
            sanitised_text(url_col),
            r"^(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]{0,255})",
            1,
        )
    )


def _merge_wrappers(wrappers: Iterable[Wrapper]) -> Wrapper:
    """Merge wrappers with a pairwise tree reduction to avoid realigning a long expression for every page."""
    stack = []
    for count, wrapper in enumerate(wrappers, 1):
        stack.append(wrapper)
        while len(stack) > count.bit_count():
            last = stack.pop()
            stack[-1].absorb(last)
    return reduce(Wrapper.absorb, stack)


def _infer_partial_wrappers(pages: pa.RecordBatch) -> Iterator[list]:
    for chunk in slice_batch(pages, "html", _INFERENCE_SLICE_BYTES):
        by_host, rows = {}, []
        for host, page in zip(chunk["host"].to_pylist(), chunk["html"], strict=True):
            by_host.setdefault(host, []).append(page)
        for host, host_pages in by_host.items():
            wrapper = _merge_wrappers(
                Wrapper.of(parse_page(page.as_py())) for page in host_pages
            )
            counts = wrapper.path_pages()
            rows.append(
                (
                    host,
                    wrapper.to_json(),
                    list(counts),
                    list(counts.values()),
                    wrapper.layout_pages(),
                )
            )
        yield list(zip(*rows, strict=True))


def _merge_sorted_partials(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def load_pruned(row: dict) -> Wrapper:
        return Wrapper.from_json(row["wrapper"]).pruned(set(row.get("unused") or ()))

    by_host = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("host")
    )
    merged = (
        {"host": host, "wrapper": _merge_wrappers(map(load_pruned, rows)).to_json()}
        for host, rows in by_host
    )
    return (pa.RecordBatch.from_pylist(chunk) for chunk in batched(merged, 256))


def _with_unused_paths(partials: DataFrame) -> DataFrame:
    """Annotate each partial wrapper with its single-page paths and rare layouts, counted over all pages of its host."""
    with_ids = materialize(partials.withColumn("part", monotonically_increasing_id()))
    paths = with_ids.select("host", "part", F.inline(arrays_zip("path", "pages")))
    totals = paths.groupBy("host", "path").agg(
        F.sum("pages").alias("total"), F.min("part").alias("part")
    )
    single_page_paths = totals.where("total = 1").select("part", "path")
    layouts = with_ids.select("host", "part", F.inline("layouts"))
    counts = layouts.groupBy("host", "path", "layout").agg(
        F.sum("pages").alias("pages")
    )
    rare = counts.join(totals.hint("merge"), ["host", "path"]).where(
        col("pages") < COMMON_FRACTION * col("total")
    )
    rare_paths = layouts.join(
        rare.hint("merge"), ["host", "layout"], "left_semi"
    ).selectExpr("part", "layout AS path")
    unused = (
        single_page_paths.unionByName(rare_paths)
        .groupBy("part")
        .agg(collect_list("path").alias("unused"))
    )
    return with_ids.join(unused.hint("merge"), "part", "left").select(
        "host", "wrapper", "unused"
    )


def infer_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all of its pages. Only wrappers and paths are shuffled, never pages.

    A wrapper retains every path found on at least two pages, and can be loaded with :meth:`Wrapper.from_json`. Pages
    whose URL is null or has no host are grouped under the empty host.
    """
    host_pages = pages.select(
        _extract_host(url_col).alias("host"), sanitised_text(html_col).alias("html")
    )
    wrappers = _with_unused_paths(
        map_batches(host_pages, _infer_partial_wrappers, _PARTIALS_SCHEMA)
    )
    for keys in (["host", pmod(xxhash64("wrapper"), lit(_MERGE_GROUPS))], ["host"]):
        wrappers = (
            wrappers.repartition(*keys)
            .sortWithinPartitions("host")
            .mapInArrow(_merge_sorted_partials, _WRAPPERS_SCHEMA)
        )
    return wrappers


def _extract_batch(pages: pa.StructArray) -> list[list[str]]:
    get_extractor = lru_cache(64)(
        lambda wrapper_json: ArticleExtractor(Wrapper.from_json(wrapper_json))
    )
    rows = ((page["html"].as_py(), page["wrapper"].as_py()) for page in pages)
    return [
        [
            (
                get_extractor(wrapper)
                if wrapper
                else ArticleExtractor(Wrapper.of(parse_page(page)))
            ).article(page)
            for page, wrapper in rows
        ]
    ]


def _extract_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractor = None
    for batch in batches:
        texts = []
        for page, wrapper in zip(batch["html"], batch["wrapper"], strict=True):
            if wrapper.is_valid:
                extractor = ArticleExtractor(Wrapper.from_json(wrapper.as_py()))
            texts.append(extractor.article(page.as_py()) if page.is_valid else None)
        articles = pa.RecordBatch.from_arrays(
            [batch["kept"], pa.array(texts, pa.string())], ["kept", "text"]
        )
        yield articles.filter(batch["html"].is_valid())


def _extract_sharded(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract articles for the hosts in ``wrappers`` by sharding their pages, with the wrapper first in each shard."""
    num_partitions = get_shuffle_partitions(host_pages.sparkSession)
    num_shards = least(
        ceil(F.count("*") / _PAGES_PER_SHARD), lit(num_partitions)
    ).alias("pieces")
    shard_counts = Lookup.store(
        host_pages.groupBy("host").agg(num_shards).join(wrappers, "host", "left_semi"),
        ["host"],
    )
    shard_id = pmod(xxhash64("html", spark_partition_id()), col("pieces"))
    sharded = (
        join_lookups(host_pages, shard_counts)
        .where("pieces IS NOT NULL")
        .withColumn("piece", shard_id)
    )
    replicated = join_lookups(wrappers, shard_counts).withColumn(
        "piece", expr("explode(sequence(0, pieces - 1))")
    )
    combined = sharded.unionByName(replicated, allowMissingColumns=True).repartition(
        num_partitions, "host", "piece"
    )
    ordered = combined.sortWithinPartitions("host", "piece", isnull("wrapper"))
    return ordered.mapInArrow(
        _extract_sorted, ordered.selectExpr("kept", "html AS text").schema
    )


def extract_articles(
    pages: DataFrame,
    wrappers: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns and each page's article ``text``, one block per line in document order.

    Null or empty HTML and pages without an article produce an empty string. If a host is missing from ``wrappers``,
    the wrapper is inferred from the page alone. Ties between page elements go to the first. Each input row produces one
    output row, including duplicates and rows with a null id, and ``text`` replaces a ``keep`` column of that name.
    Pages are never truncated, and empty input produces no rows.
    """
    passthrough = struct(*(quoted_col(name) for name in keep if name.lower() != "text"))
    host_pages = pages.select(
        _extract_host(url_col).alias("host"),
        sanitised_text(html_col).alias("html"),
        passthrough.alias("kept"),
    )
    wrappers_df = materialize(wrappers)
    is_large = octet_length("wrapper") > _INLINE_WRAPPER_BYTES
    inline = wrappers_df.select(
        "host",
        when(~is_large, col("wrapper")).alias("wrapper"),
        is_large.alias("is_long"),
    )
    joined = join_lookups(
        host_pages, Lookup(inline, ["host"], measure_bytes(inline))
    ).where("is_long IS NOT TRUE")
    articles = map_texts(
        joined, struct("html", "wrapper"), ["kept"], _extract_batch, "text string"
    )
    if not wrappers_df.where(is_large).isEmpty():
        articles = articles.unionByName(
            _extract_sharded(host_pages, wrappers_df.where(is_large))
        )
    return articles.select("kept.*", "text")
