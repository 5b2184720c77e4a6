"""Union-free regular expressions over HTML tokens, inferred by pairwise alignment.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as an expression that
matches itself. Aligning two expressions gives one that matches both: text nodes become slots,
tandem repeats become ``(...)+``, and any other mismatch becomes ``(...)?``. Slots keep statistics
on their text, which are later used to separate article content from template boilerplate.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import pairwise, zip_longest
from typing import NamedTuple

from faultlake.llm.html_tokens import OPEN, TEXT, Token

SLOT, GROUP = "#text", "#group"

_ONE_OFF_LABEL = "#once"
_MAX_TANDEM_REPEAT_LENGTH = 4
# Adjacent unnamed containers are usually page layout, so it takes _LAYOUT_PARTS to form a repeat.
_LAYOUT_LABELS = frozenset({"div", "section", "table", "td", "tr"})
_LAYOUT_PARTS = 8
# Align long sequences in segments of this many shared terms to keep the running time linear.
_LOOK_AHEAD = 128


class Fill(NamedTuple):
    """Statistics on a slot's texts. Equal min and max checksums mean the text is constant."""

    texts: int
    chars: int
    linked: int
    lowest: int
    highest: int

    def plus(self, other: "Fill") -> "Fill":
        """Return the combined statistics of both fills."""
        return Fill(
            self.texts + other.texts,
            self.chars + other.chars,
            self.linked + other.linked,
            min(self.lowest, other.lowest),
            max(self.highest, other.highest),
        )


class Term(NamedTuple):
    """An element, sibling group or text slot, with its occurrence count in ``seen``.

    ``blocks`` holds the indices of the current page's texts in a slot; stored wrappers omit it.
    """

    label: str
    children: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    fill: Fill | None = None
    blocks: tuple[int, ...] = ()

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        text = {SLOT: SLOT, GROUP: inner}.get(self.label, f"<{self.label}>{inner}</>")
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text


def build_page_expression(
    tokens: Iterable[Token], numbered: bool = True
) -> tuple[Term, list[str]]:
    """Return a page's expression and text blocks, omitting elements that contain no text."""
    texts, open_elements = [], [("body", [])]
    for kind, value, linked in tokens:
        if kind == TEXT:
            checksum = zlib.crc32(value.encode())
            fill = Fill(1, len(value), linked, checksum, checksum)
            blocks = (len(texts),) if numbered else ()
            open_elements[-1][1].append(Term(SLOT, fill=fill, blocks=blocks))
            texts.append(value)
        elif kind == OPEN:
            open_elements.append((value, []))
        else:
            label, children = open_elements.pop()
            if children:
                open_elements[-1][1].append(
                    Term(label, _collapse_tandem_repeats(children))
                )
    return Term("body", _collapse_tandem_repeats(open_elements[0][1])), texts


def generalise(one: Term, other: Term) -> Term:
    """Merge two expressions with the same label into one that matches whatever either does."""
    return Term(
        one.label,
        _align(one.children, other.children),
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.seen + other.seen,
        one.fill and one.fill.plus(other.fill),
        one.blocks + other.blocks,
    )


def to_json(term: Term) -> str:
    """Serialise an expression to JSON for storage."""

    def encode_term(node: Term) -> list:
        return [node.label, list(map(encode_term, node.children)), *node[2:6]]

    return json.dumps(encode_term(term), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialise an expression written by :func:`to_json`."""

    def decode_term(label, children, optional, repeated, seen, fill) -> Term:
        child_terms = tuple(decode_term(*child) for child in children)
        return Term(label, child_terms, optional, repeated, seen, fill and Fill(*fill))

    return decode_term(*json.loads(text))


def walk_terms(term: Term) -> Iterator[Term]:
    """Yield a term and all its descendants, depth first."""
    stack = [term]
    while stack:
        yield (current := stack.pop())
        stack += current.children


def drop_singleton_terms(term: Term, labels: Container[str]) -> Term:
    """Prune descendants that have one of ``labels`` and were seen only once."""
    children = []
    for child in term.children:
        if child.seen > 1 or child.label not in labels:
            children.append(drop_singleton_terms(child, labels))
        elif not children:
            # Terms are matched on their first child, so hold its position with a placeholder.
            children.append(Term(_ONE_OFF_LABEL))
    return term._replace(children=tuple(children))


def _collapse_tandem_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Collapse each consecutively repeating pattern of siblings into one repeated term."""
    if len(terms) < 2:
        return tuple(terms)
    labels = _get_labels(terms)
    collapsed = []
    start = 0
    while start < len(terms):
        term, end = terms[start], start + 1
        for width in range(
            1, min(_MAX_TANDEM_REPEAT_LENGTH, (len(terms) - start) // 2) + 1
        ):
            pattern = labels[start : start + width]
            pos = start + width
            while labels[pos : pos + width] == pattern:
                pos += width
            if pos - start >= (
                _LAYOUT_PARTS if _LAYOUT_LABELS.issuperset(pattern) else 2 * width
            ):
                term = _build_repeated_term(terms[start:pos], width)
                end = pos
                break
        collapsed.append(term)
        start = end
    return tuple(collapsed)


def _build_repeated_term(terms: Sequence[Term], width: int) -> Term:
    """Merge consecutive repeats of a ``width``-term pattern into one repeated term."""
    starts = range(0, len(terms), width)
    repeats = (
        terms
        if width == 1
        else [Term(GROUP, tuple(terms[i : i + width])) for i in starts]
    )
    while len(repeats) > 1:
        repeats = [
            reduce(generalise, repeats[i : i + 8]) for i in range(0, len(repeats), 8)
        ]
    return repeats[0]._replace(repeated=True)


def _align(left: Sequence[Term], right: Sequence[Term]) -> tuple[Term, ...]:
    """Align two sequences by prefix key, then by label, and resolve the remaining mismatches."""
    are_slots = len(left) == len(right) == 1 and left[0].label == right[0].label == SLOT
    if are_slots or not (left or right) or _prefix_keys(left) == _prefix_keys(right):
        return tuple(map(generalise, left, right))
    left, right = _apply_model_groups(right, left), _apply_model_groups(left, right)
    aligned = []
    for left_run, right_run in _pair_matching_runs(
        left, right, (_prefix_keys, _get_labels)
    ):
        if left_run and right_run:
            aligned += map(generalise, left_run, right_run)
        else:
            _resolve_mismatch(aligned, left_run or right_run)
    return _merge_reordered_terms(
        aligned, _unique_named_labels(left) & _unique_named_labels(right)
    )


def _unique_named_labels(terms: Sequence[Term]) -> set[str]:
    return {
        label
        for label, count in Counter(_get_labels(terms)).items()
        if count == 1 and " " in label
    }


def _merge_reordered_terms(
    aligned: Sequence[Term], labels: Container[str]
) -> tuple[Term, ...]:
    """Merge terms that share one of ``labels``, since layouts may order them differently."""
    merged = {}
    for i, term in enumerate(aligned):
        key = term.label if term.label in labels else i
        merged[key] = generalise(merged[key], term) if key in merged else term
    return tuple(merged.values())


def _pair_matching_runs(
    left_terms: Sequence[Term],
    right_terms: Sequence[Term],
    key_funcs: Sequence[Callable],
) -> Iterator[tuple[Sequence[Term], Sequence[Term]]]:
    """Yield pairs of matching runs; an unmatched run is paired with an empty sequence."""
    if not (left_terms and right_terms and key_funcs):
        yield from ((run, ()) for run in (left_terms, right_terms) if run)
        return
    for left, right in zip_longest(
        _split_segments(left_terms, right_terms),
        _split_segments(right_terms, left_terms),
        fillvalue=(),
    ):
        matcher = SequenceMatcher(
            None, key_funcs[0](left), key_funcs[0](right), autojunk=False
        )
        for (
            opcode,
            left_start,
            left_end,
            right_start,
            right_end,
        ) in matcher.get_opcodes():
            runs = left[left_start:left_end], right[right_start:right_end]
            yield from (
                [runs]
                if opcode == "equal"
                else _pair_matching_runs(*runs, key_funcs[1:])
            )


def _split_segments(
    terms: Sequence[Term], other_terms: Sequence[Term]
) -> list[Sequence[Term]]:
    """Split ``terms`` into segments, counting only labels shared with ``other_terms`` for size."""
    labels = set(_get_labels(other_terms))
    shared_indices = [i for i, term in enumerate(terms) if term.label in labels]
    boundaries = [0, *shared_indices[_LOOK_AHEAD::_LOOK_AHEAD], len(terms)]
    return [terms[start:end] for start, end in pairwise(boundaries)]


def _resolve_mismatch(aligned: list[Term], run: Sequence[Term]) -> None:
    """Add an unmatched run to ``aligned`` as repeats of the preceding terms, else as optional."""
    for width in range(1, min(_MAX_TANDEM_REPEAT_LENGTH, len(aligned), len(run)) + 1):
        if _prefix_keys(run) == _prefix_keys(aligned[-width:]) * (len(run) // width):
            aligned[-width:] = [_build_repeated_term([*aligned[-width:], *run], width)]
            return
    aligned += (term._replace(optional=True) for term in run)


def _apply_model_groups(model: Sequence[Term], terms: Sequence[Term]) -> list[Term]:
    """Wrap each ungrouped run of ``terms`` that matches a group in ``model`` in a group term."""
    terms = list(terms)
    patterns = {
        tuple(_get_labels(term.children)) for term in model if term.label == GROUP
    }
    i = 0
    while patterns and i < len(terms):
        for width in range(_MAX_TANDEM_REPEAT_LENGTH, 1, -1):
            if tuple(_get_labels(terms[i : i + width])) in patterns:
                terms[i : i + width] = [Term(GROUP, tuple(terms[i : i + width]))]
                break
        i += 1
    return terms


def _get_labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _prefix_keys(terms: Sequence[Term]) -> list[tuple]:
    return [(term.label, term.children and term.children[0].label) for term in terms]
