"""Wrapper induction: learn a union-free regular expression for a site's pages (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from the token sequence of one page and generalised by aligning it with each further page.
Mismatched text becomes a text slot, a tag present on only one side becomes optional, and recurring tags become a
repeated group. Two wrappers merge by the same alignment, so learning can be split across any number of tasks.

Sibling containers with the same key start as positional tokens, such as ``div 2/3`` for the second of three. Each has
its own positional slot until a page with a different sibling count generalises them into a repeated group. Their
statistics are also pooled under the plain key, so generalising requires no relearning. Positional slots that occur on
nearly all pages and contain paragraphs remain in use for those pages.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass, field
from heapq import nlargest
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh32_hexdigest, xxh64_intdigest

from cellcast.llm.html_tokens import TEXT, Element

# Text counts as template text once it appears on this many distinct pages, fingerprinted by their longest texts.
_MAX_SAMPLES = 3
_FINGERPRINT_TEXTS = 3

# A few articles may share a line by chance, so classifying a paragraph as template text requires more pages.
_PAGES_FOR_PARAGRAPHS = 10

# Layout container tags. Sections, rows and paragraphs are excluded: any number of them forms continuous content.
_POSITIONAL_TAGS = frozenset("center div table td".split())

# A sibling count is a site's dominant layout if it occurs on at least this fraction of the pages with that container.
COMMON_FRACTION = 0.8


class Run(NamedTuple):
    """The keys of a single element or of a repeated group of elements."""

    keys: tuple[str, ...]
    repeated: bool


def fold(runs: list[Run]) -> list[Run]:
    """Collapse the runs from a key's first to its last occurrence into a repeated group, so each key occurs once."""
    last_position = {key: position for position, run in enumerate(runs) for key in run.keys}
    folded, start, stop = [], 0, 0
    for position, run in enumerate(runs):
        stop = max(stop, *map(last_position.get, run.keys))
        if position == stop:
            keys = dict.fromkeys(key for member in runs[start : stop + 1] for key in member.keys)
            folded.append(Run(tuple(keys), run.repeated or start < stop))
            start = stop + 1
    return folded


def _token_key(token: str) -> str:
    return token.partition(" ")[0]


def _token_layout(token: str) -> str:
    """Strip the sibling index from a token, so ``div 2/3`` becomes ``div /3``. Plain keys are unchanged."""
    key, _, position = token.partition(" ")
    return f"{key} /{position.partition('/')[2]}" if position else key


def _tokenize_children(element: Element, in_positional: bool) -> tuple[str, ...]:
    """Tokenize an element's children. Inside a positional slot, even containers with a unique key are numbered."""
    counts, seen, tokens = {}, {}, []
    for child in element.children:
        counts[child.key] = counts.get(child.key, 0) + 1
    for child in element.children:
        seen[child.key] = seen.get(child.key, 0) + 1
        is_positional = child.tag in _POSITIONAL_TAGS and (in_positional or counts[child.key] > 1)
        tokens.append(f"{child.key} {seen[child.key]}/{counts[child.key]}" if is_positional else child.key)
    return tuple(tokens)


def _generalise_conflicting_positions(runs: list[Run], other: list[Run]) -> list[Run]:
    """Collapse positional tokens into a repeated group where ``other`` has a different sibling count."""
    layouts = {_token_key(token): _token_layout(token) for run in other for token in run.keys}

    def resolve_token(token: str) -> str:
        return token if layouts.get(_token_key(token)) in (None, _token_layout(token)) else _token_key(token)

    return fold([Run(tuple(map(resolve_token, run.keys)), run.repeated) for run in runs])


def align(known: list[Run], new: list[Run]) -> list[Run]:
    """Merge two run sequences into one that matches both. On a mismatch, look ahead in ``known`` for the new token."""
    if known == new:
        return known
    known, new = _generalise_conflicting_positions(known, new), _generalise_conflicting_positions(new, known)
    positions = {key: position for position, run in enumerate(known) for key in run.keys}
    aligned, position = [], 0
    for run in new:
        match = min((positions[key] for key in run.keys if positions.get(key, -1) >= position), default=None)
        if match is None:
            aligned.append(run)
        else:
            aligned += *known[position:match], Run(known[match].keys + run.keys, known[match].repeated or run.repeated)
            position = match + 1
    return fold(aligned + known[position:])


@dataclass(slots=True, eq=False)
class Wrapper:
    """The expression node for one element: the ``runs`` of its ``children`` and its aggregate match statistics.

    ``matches`` counts the matched elements and ``parents`` their distinct parents. ``shared`` maps hash to length for
    each text found here on every page. ``witnesses`` samples page fingerprints to show whether those pages differ.
    """

    parents: int = 1
    matches: int = 1
    chars: int = 0
    link_chars: int = 0
    pages: int = 1
    shared: dict[str, int] = field(default_factory=dict)
    witnesses: list[str] = field(default_factory=list)
    runs: list[Run] = field(default_factory=list)
    children: dict[str, "Wrapper"] = field(default_factory=dict)

    @classmethod
    def of(cls, element: Element) -> "Wrapper":
        """Build a wrapper from a single page or subtree."""
        return cls._of_all([element], 1, _hash_text("".join(nlargest(_FINGERPRINT_TEXTS, _iter_texts(element), key=len))))

    @classmethod
    def _of_all(cls, elements: list[Element], parents: int, fingerprint: str) -> "Wrapper":
        root = cls(parents)
        stack = [(root, elements, False, False)]
        while stack:
            node, group, in_positional, is_pooled = stack.pop()
            node.matches, node.chars = len(group), sum(elem.chars for elem in group)
            node.link_chars = sum(elem.link_chars for elem in group)
            if in_positional or group[0].tag == TEXT:
                node.witnesses = [fingerprint]
            if group[0].tag == TEXT:
                node.shared = {_hash_text(elem.text): elem.chars for elem in group}
                continue
            is_pooled = not in_positional and (is_pooled or len(group) > 1)
            sequences = [_keys(elem) if is_pooled else _tokenize_children(elem, in_positional) for elem in group]
            for sequence in dict.fromkeys(sequences):
                runs = fold([Run((token,), False) for token in sequence])
                node.runs = align(node.runs, runs) if node.runs else runs
            expected = node.expected()
            child_groups = {token: entry for token, entry in _group_children_by_token(group, sequences).items() if token in expected}
            if not in_positional and not is_pooled:
                child_groups |= _group_children_by_token(group, map(_keys, group))
            for token, (children, parent_count) in child_groups.items():
                node.children[token] = cls(parent_count)
                stack.append((node.children[token], children, in_positional or token != _token_key(token), is_pooled))
        return root

    def expected(self) -> set[str]:
        """Return the child tokens that the expression allows."""
        return {token for run in self.runs for token in run.keys}

    def absorb(self, other: "Wrapper") -> "Wrapper":
        """Merge ``other`` into this wrapper so that it matches both. The statistics do not depend on merge order."""
        pairs = [(self, other)]
        for known, new in pairs:
            pairs += [(known.children[key], child) for key, child in new.children.items() if key in known.children]
            known._absorb_node(new)
        return self

    def _absorb_node(self, other: "Wrapper") -> None:
        self.parents += other.parents
        self.matches += other.matches
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.pages += other.pages
        self.shared = {text_hash: chars for text_hash, chars in self.shared.items() if text_hash in other.shared}
        self.witnesses = sorted({*self.witnesses, *other.witnesses})[:_MAX_SAMPLES]
        self.children = other.children | self.children
        if self.runs != other.runs:
            self.runs = align(self.runs, other.runs)
            expected, children = self.expected(), self.children
            self.children = {key: child for key, child in children.items() if key in expected or _token_key(key) in children}

    def slots(self, page: Element) -> dict[Element, "Wrapper"]:
        """Map each element of a page to the pooled slot for its key path, with parents before children.

        A missing path is rebuilt from all of the page's elements on that path, which is exact if no other page has it.
        """
        slots, stack = {}, [([page], self)]
        while stack:
            group, node = stack.pop()
            slots.update(dict.fromkeys(group, node))
            for key, (children, parent_count) in _group_children_by_token(group, map(_keys, group)).items():
                stack.append((children, node.children.get(key) or Wrapper._of_all(children, parent_count, "")))
        return slots

    def places(self, page: Element, get_allowed_tokens: Callable[["Wrapper"], set[str]]) -> dict[Element, "Wrapper"]:
        """Map a page's elements to the nodes at or below positional slots that were seen on enough distinct pages.

        ``get_allowed_tokens`` returns a node's allowed tokens. It is passed in so the caller can cache across pages.
        """
        positional_slots, stack = {}, [(page, self)]
        while stack:
            element, node = stack.pop()
            allowed, in_positional = get_allowed_tokens(node), element in positional_slots
            for child, token in zip(element.children, _tokenize_children(element, in_positional), strict=True):
                if token not in allowed:
                    continue
                if in_positional or token != child.key:
                    if len(node.children[token].witnesses) < _MAX_SAMPLES:
                        continue
                    positional_slots[child] = node.children[token]
                if child.children:
                    stack.append((child, node.children[token]))
        return positional_slots

    def repeating(self) -> set["Wrapper"]:
        """Return the nodes whose subtree contains repeated elements, such as the paragraphs of an article."""
        repeating_nodes = set()
        for node in reversed(list(self._nodes())):
            if node.matches > node.pages > 1 or not repeating_nodes.isdisjoint(node.children.values()):
                repeating_nodes.add(node)
        return repeating_nodes

    def _outer_places(self) -> Iterator[tuple[str, "Wrapper", "Wrapper"]]:
        """Yield (token, positional slot, pooled slot) for each positional child that also has a pooled slot."""
        for token, child in self.children.items():
            if token != _token_key(token) and _token_key(token) in self.children:
                yield token, child, self.children[_token_key(token)]

    def usual_places(self, repeating_nodes: Container["Wrapper"]) -> set[str]:
        """Return the positional tokens of dominant layouts that have a repeating slot, tolerating outlier pages."""
        dominant = [token for token, slot, pooled in self._outer_places() if slot.pages >= COMMON_FRACTION * pooled.pages]
        layouts = {_token_layout(token) for token in dominant if self.children[token] in repeating_nodes}
        return {token for token in dominant if _token_layout(token) in layouts}

    def may_be_paragraph(self, repeating_nodes: Container["Wrapper"]) -> bool:
        """Return whether this slot may be a paragraph of a few articles whose paragraph counts match by chance."""
        return self.pages < _PAGES_FOR_PARAGRAPHS and self not in repeating_nodes

    def _fixed_chars(self) -> int:
        return self.pages * sum(self.shared.values()) if len(self.witnesses) == _MAX_SAMPLES else 0

    def holds_copies(self) -> bool:
        """Return whether most but not all of the slot's text is constant, which suggests near-duplicate articles."""
        return self.chars / 2 < self._fixed_chars() < self.chars

    def template_chars(self) -> int:
        """Return the number of characters in this slot that are template text."""
        fixed = self._fixed_chars()
        return 0 if self.holds_copies() or (fixed < self.chars and self.pages < _PAGES_FOR_PARAGRAPHS) else fixed

    def always_has(self, text: str) -> bool:
        """Return whether ``text`` appears in this slot on every page."""
        return _hash_text(text) in self.shared

    def _nodes(self) -> Iterator["Wrapper"]:
        queue = [self]
        for node in queue:
            yield node
            queue += node.children.values()

    def fullest_child(self) -> dict[str, "Wrapper"]:
        """Return ``{key: child}`` for the child with the most text among those on multiple pages, or ``{}`` if none."""
        candidates = [(child.chars, key) for key, child in self.children.items() if child.pages > 1 and key == _token_key(key)]
        return {key: self.children[key] for _, key in nlargest(1, candidates)}

    def _paths(self) -> Iterator[tuple[int, "Wrapper"]]:
        queue = [(0, self)]
        for path, node in queue:
            yield path, node
            queue += [(_hash_path(path, key), child) for key, child in node.children.items() if key == _token_key(key)]

    def path_pages(self) -> dict[int, int]:
        """Return the page count of each key path, keyed by path hash."""
        return {path: node.pages for path, node in self._paths()}

    def layout_pages(self) -> list[tuple[int, int, int]]:
        """Return (path hash, layout hash, page count) for each container layout on each path."""
        slot_counts = ((path, token, slot.pages) for path, node in self._paths() for token, slot, _ in node._outer_places())
        return sorted({(_hash_path(path, _token_key(token)), _hash_path(path, _token_layout(token)), pages) for path, token, pages in slot_counts})

    def pruned(self, unused_hashes: Container[int]) -> "Wrapper":
        """Prune the site's single-page paths and non-dominant layouts, given by ``unused_hashes``, in place.

        Extraction is unaffected: :meth:`slots` rebuilds pruned paths, and pruned layouts become repeated groups.
        """
        stack = [(0, self)] if unused_hashes else []
        while stack:
            path, node = stack.pop()
            singletons = {token for token in {*node.children, *node.expected()} if _hash_path(path, _token_key(token)) in unused_hashes}
            rare_tokens = {token for token, _, _ in node._outer_places() if _hash_path(path, _token_layout(token)) in unused_hashes}
            node.children = {key: child for key, child in node.children.items() if key not in singletons and key not in rare_tokens}
            retained_keys = ([_token_key(key) if key in rare_tokens else key for key in run.keys if key not in singletons] for run in node.runs)
            runs = (Run(tuple(keys), run.repeated) for keys, run in zip(retained_keys, node.runs, strict=True))
            node.runs = fold([run for run in runs if run.keys])
            stack += [(_hash_path(path, _token_key(token)), child) for token, child in node.children.items()]
        return self

    def expression(self) -> str:
        """Render as text: ``#text`` is a slot, ``#fixed`` template text, ``(...)?`` optional, ``(...)+`` repeated."""
        output, stack = [], [(self, "html", self)]
        while stack:
            fragment = stack.pop()
            if isinstance(fragment, str):
                output.append(fragment)
            else:
                stack += reversed(Wrapper._pieces(*fragment))
        return "".join(output)

    def _pieces(self, key: str, pooled: "Wrapper") -> list:
        if key == TEXT:
            return ["#fixed" if self.template_chars() == self.chars else TEXT]
        fragments = []
        for run in self.runs:
            body = []
            for token in run.keys:
                child, pooled_child = self.children.get(token), pooled.children[_token_key(token)]
                member = (child or pooled_child, _token_key(token), pooled_child)
                body += ["(", member, ")?"] if len(run.keys) > 1 or not child or child.parents < self.matches else [member]
            fragments += ["(", *body, ")+"] if run.repeated else body
        return [f"<{key}>", *fragments, "</>"]

    def to_json(self) -> str:
        """Serialise the wrapper for storage and shuffles as a flat list of nodes in breadth-first order."""
        get_fields = attrgetter(*self.__slots__[:-1])
        return json.dumps([[*get_fields(node), list(node.children)] for node in self._nodes()], separators=",:")

    @classmethod
    def from_json(cls, payload: str) -> "Wrapper":
        """Deserialise a wrapper written by :meth:`to_json`."""
        rows = json.loads(payload)
        nodes = [cls(*stats, [Run(tuple(keys), repeated) for keys, repeated in runs]) for *stats, runs, _ in rows]
        child_nodes = iter(nodes[1:])
        for node, row in zip(nodes, rows, strict=True):
            node.children = {key: next(child_nodes) for key in row[-1]}
        return nodes[0]


def _keys(element: Element) -> tuple[str, ...]:
    return tuple([child.key for child in element.children])


def _group_children_by_token(elements: list[Element], sequences: Iterable[tuple[str, ...]]) -> dict[str, tuple[list[Element], int]]:
    """Group the children of ``elements`` by token, returning each group with its number of distinct parents."""
    children, parents = defaultdict(list), defaultdict(set)
    for element, sequence in zip(elements, sequences, strict=True):
        for child, token in zip(element.children, sequence, strict=True):
            children[token].append(child)
            parents[token].add(element)
    return {token: (group, len(parents[token])) for token, group in children.items()}


def _hash_path(parent_hash: int, segment: str) -> int:
    return xxh64_intdigest(segment.encode(), parent_hash) >> 1


def _hash_text(text: str) -> str:
    return xxh32_hexdigest(text.encode())


def _iter_texts(element: Element) -> Iterator[str]:
    stack = [element]
    while stack:
        element = stack.pop()
        stack += reversed(element.children)
        if element.text:
            yield element.text
