"""Select the wrapper slots that contain article content, using statistics from all of a site's pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from reelhouse.llm.wrappers import GROUP, SLOT, Term

# Tags, and keywords in class, id and role attributes, that usually indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer form header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe unshown widget".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset("blockquote dl figure ol p pre ul".split())
_POST_TAGS = frozenset({"article", "div", "li"})
_CHAPTER_HEADINGS = frozenset({"h1", "h2", "h3"})
# Tags that are tracked across an element's ancestors and descendants at any depth.
_CONTENT_SIGNAL_TAGS = _ARTICLE_TAGS | _HEADINGS | {"p"}

# Text that is identical on this many pages with distinct articles is treated as template text.
MIN_TEMPLATE_PAGES = 3
# Minimum fraction of a page's text that an element must contain for the article search to descend into it.
DOMINANT_SHARE = 2 / 3

type Filler = tuple[Hashable, int]


class SlotStats(NamedTuple):
    """Statistics for a slot's text across a set of pages. The min and max hashes are equal if the text is constant.

    ``pages`` counts duplicates with the same shape once, while ``articles`` counts duplicates of any shape once.
    ``articles`` is exact up to ``MIN_TEMPLATE_PAGES``: below that, ``article_hashes`` lists every article.
    """

    pages: int
    chars: int
    link_chars: int
    least_hash: int
    greatest_hash: int
    articles: int = 1
    article_hashes: Sequence[int] = ()

    @property
    def is_fixed(self) -> bool:
        return (
            self.articles >= MIN_TEMPLATE_PAGES
            and self.least_hash == self.greatest_hash
        )


def merge_slot_stats(stats: Iterable[SlotStats]) -> SlotStats:
    """Merge the statistics of several slots. The merge is commutative and associative."""
    pages, chars, link_chars, min_hashes, max_hashes, articles, article_hashes = zip(
        *stats
    )
    hashes = sorted(set().union(*article_hashes))[:MIN_TEMPLATE_PAGES]
    num_articles = max(*articles, len(hashes))
    return SlotStats(
        sum(pages),
        sum(chars),
        sum(link_chars),
        min(min_hashes),
        max(max_hashes),
        num_articles,
        hashes,
    )


class _LayoutNode(NamedTuple):
    """A wrapper element. Node ids follow document order; ``tags`` holds its own and its ancestors' signal tags."""

    parent: int
    tag: str
    repeated: bool
    tags: frozenset[str]
    in_post: bool


class _Field(NamedTuple):
    """A slot with its containing node (``place``), that node's id (``at``) and the wrapper slot's statistics."""

    number: int
    at: int
    place: _LayoutNode
    evidence: SlotStats
    is_fixed: bool = False

    @property
    def weight(self) -> float:
        return (self.evidence.chars - self.evidence.link_chars) / self.evidence.pages

    def within(self, tags: frozenset[str]) -> bool:
        return not tags.isdisjoint(self.place.tags)


class Layout(NamedTuple):
    """The slots of a subset of a site's shapes, with their site-wide statistics and ancestor nodes."""

    fields: dict[int, _Field]
    places: dict[int, _LayoutNode]


def build_layouts(
    wrapper: Term, stats_by_filler: Mapping[Filler, SlotStats]
) -> dict[Hashable, Layout]:
    """Build a layout for every part that fills the site's wrapper.

    Alignment can spread a rare notice over several slots, so slots with the same label path are also checked together.
    """
    nodes, slots = _find_candidate_slots(wrapper)
    merged_stats = [
        merge_slot_stats(stats_by_filler[filler] for filler in slot.fillers)
        for slot, _, _ in slots
    ]
    stats_by_path = defaultdict(list)
    for (_, _, path), stats in zip(slots, merged_stats):
        stats_by_path[path].append(stats)
    fixed_paths = {
        path
        for path, path_stats in stats_by_path.items()
        if merge_slot_stats(path_stats).is_fixed
    }
    by_part = {part: {} for part, _ in stats_by_filler}
    for (slot, node_id, path), stats in zip(slots, merged_stats):
        for part, index in slot.fillers:
            by_part[part][index] = _Field(
                index,
                node_id,
                nodes[node_id],
                stats,
                stats.is_fixed or path in fixed_paths,
            )
    return {
        part: Layout(fields, _find_ancestors(fields.values(), nodes))
        for part, fields in by_part.items()
    }


def select_article_slots(layout: Layout, slot_map: Mapping[int, int]) -> list[int]:
    """Return the indices of a shape's article slots. ``slot_map`` maps the shape's slots to the layout's."""
    fields = [
        layout.fields[slot]._replace(number=i)
        for i, slot in sorted(slot_map.items())
        if slot in layout.fields
    ]
    return sorted(
        field.number for field in _select_article_fields(fields, layout.places)
    )


def find_content_slots(page: Term, stats: Sequence[SlotStats]) -> list[int]:
    """Return candidate article slot indices using only the page's own markup. Duplicate pages match on these slots."""
    index_by_id = {id(slot): i for i, slot in enumerate(page.slots())}
    nodes, slots = _find_candidate_slots(page)
    candidates = ((index_by_id[id(slot)], node_id) for slot, node_id, _ in slots)
    return [
        f.number
        for f in _drop_link_lists(
            [_Field(i, node_id, nodes[node_id], stats[i]) for i, node_id in candidates]
        )
    ]


def _find_candidate_slots(
    wrapper: Term,
) -> tuple[dict[int, _LayoutNode], list[tuple[Term, int, int]]]:
    """Return the nodes and slots outside boilerplate elements. Each slot is a (term, node id, label path id) tuple."""
    subtree_tags = _collect_subtree_tags(wrapper)
    nodes = {0: _LayoutNode(-1, "", False, frozenset(), False)}
    slots = []
    paths = {}
    stack = [(child, 0, -1, False) for child in reversed(wrapper.children)]
    while stack:
        term, node_id, path, in_header = stack.pop()
        parent, tag = nodes[node_id], _tag(term)
        if term.label == SLOT:
            if not in_header or parent.tag in _HEADINGS:
                slots.append((term, node_id, path))
        elif term.label != GROUP:
            if _is_boilerplate(term, subtree_tags[id(term)]):
                if "header" not in term.label.split() or parent.tags.isdisjoint(
                    _ARTICLE_TAGS
                ):
                    continue
                in_header = True
            tags = parent.tags | {tag} if tag in _CONTENT_SIGNAL_TAGS else parent.tags
            node = _LayoutNode(
                node_id,
                tag,
                term.repeated,
                tags,
                parent.in_post or _is_post(term, subtree_tags[id(term)]),
            )
            node_id, path = len(nodes), paths.setdefault((path, term.label), len(paths))
            nodes[node_id] = node
        stack += [
            (child, node_id, path, in_header) for child in reversed(term.children)
        ]
    return nodes, slots


def _collect_subtree_tags(wrapper: Term) -> dict[int, frozenset[str]]:
    """Return the content signal tags in each term's subtree, keyed by ``id(term)``."""
    tags = {}
    for term in reversed(list(wrapper.walk())):
        tags[id(term)] = (_CONTENT_SIGNAL_TAGS & {_tag(term)}).union(
            *[tags[id(child)] for child in term.children]
        )
    return tags


def _find_ancestors(
    fields: Iterable[_Field], nodes: Mapping[int, _LayoutNode]
) -> dict[int, _LayoutNode]:
    """Return all ancestor nodes of the fields, in document order."""
    ancestor_ids = set()
    for field in fields:
        node_id = field.at
        while node_id >= 0 and node_id not in ancestor_ids:
            ancestor_ids.add(node_id)
            node_id = nodes[node_id].parent
    return {node_id: nodes[node_id] for node_id in sorted(ancestor_ids)}


def _is_boilerplate(term: Term, tags: frozenset[str]) -> bool:
    """Check for a boilerplate tag or keyword, exempting whole-page containers with a class like ``with-sidebar``."""
    if _tag(term) in _BOILERPLATE_TAGS or _tag(term) == "header":
        return True
    keywords = _BOILERPLATE_KEYWORDS.intersection(term.label.split())
    if not keywords:
        return False
    wraps_page = (
        "main" in tags
        or {"h1", "article"} <= tags
        or {"h1", "p"} <= tags
        and keywords <= {"form", "sidebar"}
    )
    return not wraps_page


def _select_article_fields(
    fields: list[_Field], nodes: Mapping[int, _LayoutNode]
) -> list[_Field]:
    """Drop link lists, template text and comments, then narrow to the element with most of the remaining text."""
    fields = _drop_link_lists(fields)
    if any(not f.is_fixed and not f.within(_HEADINGS) for f in fields):
        fields = [
            f
            for f in fields
            if not f.is_fixed or f.within(_HEADINGS) and f.within(_ARTICLE_TAGS)
        ]
    fields = _drop_comment_threads(fields, nodes)
    if article_fields := [f for f in fields if f.within(frozenset({"article"}))]:
        return article_fields
    headlines = [f for f in fields if f.within(frozenset({"h1"}))]
    return headlines + _narrow_to_dominant_container(
        [f for f in fields if not f.within(frozenset({"h1"}))], nodes
    )


def _drop_link_lists(fields: list[_Field]) -> list[_Field]:
    fields = [f for f in fields if f.within(_ARTICLE_TAGS)] or fields
    return [f for f in fields if not _is_link_list(f)]


def _is_link_list(field: _Field) -> bool:
    is_prose = field.place.tag in ("p", "h1") and field.within(_ARTICLE_TAGS)
    return (
        not is_prose
        and field.evidence.link_chars > DOMINANT_SHARE * field.evidence.chars
    )


def _drop_comment_threads(
    fields: list[_Field], nodes: Mapping[int, _LayoutNode]
) -> list[_Field]:
    """Drop comments that have no identifying class: posts outside the element with the first run of paragraphs."""
    paragraph_runs = (
        f.place for f in fields if f.place.tag == "p" and f.place.repeated
    )
    body_id = next((run.parent for run in paragraph_runs if not run.in_post), 0)
    if not body_id:
        return fields
    body_slots = {f.number for f in _fields_in_container(body_id, fields, nodes)}
    return [f for f in fields if f.number in body_slots or not f.place.in_post]


def _is_post(term: Term, tags: frozenset[str]) -> bool:
    """Check for a repeated element with several required children (e.g. author and text) and no chapter heading."""
    if (
        not term.repeated
        or _tag(term) not in _POST_TAGS
        or sum(not child.optional for child in term.children) < 2
    ):
        return False
    return tags.isdisjoint(_CHAPTER_HEADINGS)


def _narrow_to_dominant_container(
    fields: list[_Field], nodes: Mapping[int, _LayoutNode]
) -> list[_Field]:
    """Descend while one child holds the dominant share of text and none is prose, then return that node's fields."""
    weights: Counter[int] = Counter()
    for f in fields:
        weights[f.at] += f.weight
    children = defaultdict(list)
    for node_id, node in reversed(_find_ancestors(fields, nodes).items()):
        weights[node.parent] += weights[node_id]
        children[node.parent].append(node_id)
    container_id = 0
    while children[container_id] and not any(
        nodes[node_id].tag in _PROSE_TAGS for node_id in children[container_id]
    ):
        heaviest_child = max(reversed(children[container_id]), key=weights.__getitem__)
        if weights[heaviest_child] < DOMINANT_SHARE * weights[container_id]:
            break
        container_id = heaviest_child
    return _fields_in_container(container_id, fields, nodes)


def _fields_in_container(
    container_id: int, fields: list[_Field], nodes: Mapping[int, _LayoutNode]
) -> list[_Field]:
    subtree_ids = {container_id}
    for node_id, node in _find_ancestors(fields, nodes).items():
        if node.parent in subtree_ids:
            subtree_ids.add(node_id)
    return [f for f in fields if f.at in subtree_ids]


def _tag(term: Term) -> str:
    return term.label.partition(" ")[0]
