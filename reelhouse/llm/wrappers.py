"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). The expression is a sequence of terms: a text slot, a
tag pair enclosing a sequence, or an untagged group of terms. Any term may be optional or repeated, and there is
no alternation. Each page starts as its own wrapper. Wrappers are aligned pairwise, and a mismatch is resolved as
another occurrence of a repeated group where possible, and otherwise by making the unmatched terms optional.
Pages may be nested arbitrarily deep, so their trees are traversed iteratively.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Set
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from itertools import count

from reelhouse.llm.markup import Element

SLOT, GROUP = "#text", "#group"
MAX_GROUP_TERMS = 4

# Queue of matched term pairs whose children have not been aligned yet.
type _Pairs = deque[tuple[Term, Term]]


@dataclass(slots=True)
class Term:
    """A node in a wrapper expression. A slot collects the values aligned with it in ``fillers``."""

    label: str
    children: list[Term] = field(default_factory=list)
    repeated: bool = False
    optional: bool = False
    fillers: list = field(default_factory=list)

    @property
    def token(self) -> str:
        """The alignment key: two terms can be aligned only if their tokens are equal."""
        return (
            f"({','.join(child.token for child in self.children)})"
            if self.label == GROUP
            else self.label
        )

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.children)

    def slots(self) -> list[Term]:
        return [term for term in self.walk() if term.label == SLOT]

    def outline(self) -> list[tuple[str, int, int]]:
        """Return the structure without its text, as (label, quantifier flags, child count) tuples in preorder."""
        return [
            (term.label, term.repeated + 2 * term.optional, len(term.children))
            for term in self.walk()
        ]

    def __str__(self) -> str:
        parts, stack = [], [self]
        while stack:
            term = stack.pop()
            if isinstance(term, str):
                parts.append(term)
                continue
            start, end = {SLOT: (SLOT, ""), GROUP: ("", ""), "": ("", "")}.get(
                term.label, (f"<{term.label}>", "</>")
            )
            if quantifier := ("", "+", "?", "*")[term.repeated + 2 * term.optional]:
                start, end = f"({start}", f"{end}){quantifier}"
            stack += [end, *reversed(term.children), start]
        return "".join(parts)


def build_page_expression(root: Element) -> Term:
    """Build a page's expression, collapsing repeats and omitting empty elements. Slot fillers are block indices."""
    elements, expressions = [root], {}
    for element in elements:
        elements += [child for child in element.children if not isinstance(child, int)]
    for element in reversed(elements):
        terms = []
        for child in element.children:
            if isinstance(child, int):
                terms.append(Term(SLOT, fillers=[child]))
            elif (term := expressions.pop(id(child))).children:
                terms.append(term)
        expressions[id(element)] = Term(
            element.label, _fold_repeats(terms) if len(terms) > 1 else terms
        )
    return expressions[id(root)]


def from_outline(outline: list, outline_id: object) -> Term:
    """Rebuild an expression from its outline, filling each slot with ``outline_id`` and the slot's index."""
    slot_ids, sentinel = count(), Term(GROUP)
    parents = [sentinel]
    for label, flags, num_children in outline:
        term = Term(
            label,
            [],
            bool(flags & 1),
            bool(flags & 2),
            [(outline_id, next(slot_ids))] if label == SLOT else [],
        )
        parents.pop().children.append(term)
        parents += [term] * num_children
    return sentinel.children[0]


def generalise(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` in place so that it also matches everything ``sample`` matches."""
    _generalise_terms(deque([(wrapper, sample)]))
    return wrapper


def merge(wrappers: Mapping[int, Term], page_counts: Mapping[int, int]) -> Term:
    """Merge wrappers into one, mutating the inputs. In each pair, the wrapper with fewer pages is the sample.

    Merge order follows a binary trie of the keys, least significant bit first. Wrappers whose keys share the same
    low bits can therefore be pre-merged, using those bits as their key, without changing the result.
    """

    def merge_subtree(keys: list[int], bit: int) -> Term:
        if len(keys) == 1:
            return wrappers[keys[0]]
        branches = [
            [key for key in keys if key >> bit & 1 == bit_value] for bit_value in (0, 1)
        ]
        branches.sort(key=lambda branch: -sum(page_counts[key] for key in branch))
        return reduce(
            generalise,
            [merge_subtree(branch, bit + 1) for branch in branches if branch],
        )

    return merge_subtree(list(wrappers), 0)


def _generalise_terms(pairs: _Pairs) -> None:
    """Merge each sample term into its wrapper term. FIFO order ensures a sample is complete before it is merged."""
    while pairs:
        wrapper, sample = pairs.popleft()
        wrapper.repeated |= sample.repeated
        wrapper.optional |= sample.optional
        wrapper.fillers += sample.fillers
        if wrapper.label != SLOT:
            wrapper.children = _align(wrapper.children, sample.children, pairs)


def _align(left: list[Term], right: list[Term], pairs: _Pairs) -> list[Term]:
    if _tokens(left) == _tokens(right):
        pairs.extend(zip(left, right))
        return left
    patterns = {_tokens(term.children) for term in left + right if term.label == GROUP}
    for size in sorted(set(map(len, patterns))):
        left, right = _fold_repeats_of_size(
            left, patterns, size, pairs
        ), _fold_repeats_of_size(right, patterns, size, pairs)
    aligned: list[Term] = []
    matcher = SequenceMatcher(None, _tokens(left), _tokens(right))
    for opcode, left_start, left_stop, right_start, right_stop in matcher.get_opcodes():
        left_span = left[left_start:left_stop]
        right_span = right[right_start:right_stop]
        if opcode == "equal":
            pairs.extend(zip(left_span, right_span))
            aligned += left_span
        else:
            for term in left_span + right_span:
                term.optional = True
            aligned += left_span + right_span
    return aligned


def _fold_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a term sequence into one repeated term, shortest patterns first."""
    pairs: _Pairs = deque()
    for size in range(1, MAX_GROUP_TERMS + 1):
        tokens = _tokens(terms)
        windows = (
            tokens[start : start + 2 * size]
            for start in range(len(tokens) - 2 * size + 1)
        )
        # "a b a b a" repeats both "a b" and "b a". Collapse only the first rotation found.
        patterns = {}
        for pattern in dict.fromkeys(
            window[:size] for window in windows if window[:size] == window[size:]
        ):
            patterns.setdefault(
                min(pattern[i:] + pattern[:i] for i in range(size)), pattern
            )
        if patterns:
            terms = _fold_repeats_of_size(terms, set(patterns.values()), size, pairs)
    _generalise_terms(pairs)
    return terms


def _fold_repeats_of_size(
    terms: list[Term], patterns: Set[tuple[str, ...]], size: int, pairs: _Pairs
) -> list[Term]:
    """Collapse consecutive occurrences of each pattern of length ``size`` into one repeated term, in a single pass."""
    tokens, folded, position = _tokens(terms), [], 0
    while position < len(terms):
        stop = position + size
        if tokens[position:stop] not in patterns:
            folded.append(terms[position])
            position += 1
            continue
        occurrence = Term(GROUP, terms[position:stop]) if size > 1 else terms[position]
        occurrence.repeated, position = True, stop
        if folded and folded[-1].token == occurrence.token:
            pairs.append((folded[-1], occurrence))
        else:
            folded.append(occurrence)
    return folded


def _tokens(terms: list[Term]) -> tuple[str, ...]:
    return tuple([term.token for term in terms])
