"""Main-text extraction from web pages using a tree-structured random field over DOM nodes.

Each node is labelled as frame (an ancestor of the article), content or boilerplate. Pairwise
potentials link each node to its parent, so comment text is dropped with its thread and a short line
is kept with its article. Sum-product belief propagation computes the marginals, and a text node is
kept if its probability of being content exceeds 0.5.
"""

from __future__ import annotations

import difflib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from estatehub.llm import dom
from estatehub.llm.corpus import bounded_sample
from estatehub.llm.random_fields import Forest, RandomField
from estatehub.llm.texts import sizes_to_offsets, map_text_batches, to_struct_array

FRAME, CONTENT, BOILERPLATE = range(3)
# Tags grouped by their role in a page. Any other tag is treated as a generic container.
TAG_GROUPS = (
    dom.ROOT,
    dom.TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "blockquote pre",
    "dl ol ul",
    "dd dt li",
    "caption table td th tr",
    "figcaption figure",
    "article",
    "main",
    "section",
    "header hgroup",
    "address aside dialog footer menu nav",
    "fieldset form legend",
)
# Keywords in a class, id or role that usually indicate content, a header or boilerplate.
CONTENT_NAMES = "article|body|content|entry|main|post|prose|story|text"
HEADER_NAMES = "head|header|masthead|top"
BOILERPLATE_NAMES = (
    "ad|ads|advert[a-z]*|alert|banner|breadcrumbs?|byline|comments?|complementary|consent|"
    "contentinfo|cookies?|copyright|discussion|foot|footer|login|menu|modal|nav[a-z]*|newsletter|"
    "notice|pagination|popup|promo|related|repl(y|ies)|search|share|side|sidebar|signup|social|"
    "sponsor[a-z]*|subscribe|tags|widget"
)
# Keywords that only describe position or shape, and so do not change the meaning of a name.
LAYOUT_WORDS = (
    "area|bar|block|bottom|box|buttons|container|form|global|inner|item|left|links|list|page|"
    f"posts|right|section|site|slot|unit|wrap|wrapper|{CONTENT_NAMES}|{HEADER_NAMES}"
)
# Phrases that indicate boilerplate when they appear in a short text node.
BOILERPLATE_PHRASES = (
    r"©|\b(advertisement|all rights reserved|comments?|cookies|log in|newsletter|privacy|reply|"
    r"says:|share this|sign up|sponsored|subscribe|wrote:)"
)
SHORT_RUN = 200
PENALTY = 0.3
SLICE_BYTES = 2**20
RESULT_SCHEMA = "text string, blocks_kept int, blocks_dropped int"


class PageBatch:
    """The DOM trees of a batch of pages, stored as one forest with an array per node property."""

    def __init__(self, pages: Sequence[str]):
        trees = [dom.parse(page) for page in pages]
        self.offsets = sizes_to_offsets([len(tree) for tree in trees])
        self.root = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        columns = list(zip(*(node for tree in trees for node in tree)))
        nodes = dom.Node(*(columns or [()] * len(dom.Node._fields)))
        self.parent = np.array(nodes.parent, int) + self.root
        self.forest = Forest(self.parent, np.array(nodes.depth, int))
        self.text = nodes.text
        self.tag = pa.array(nodes.tag, pa.string())
        self.names = pa.array(nodes.names, pa.string())
        self.link_chars = np.array(nodes.link_chars)
        self.controls = np.array(nodes.controls)
        self.is_text = self.has_tag(dom.TEXT)

    def has_tag(self, tags: str) -> np.ndarray:
        return np.asarray(pc.is_in(self.tag, pa.array(tags.split())))

    def is_named(self, keywords: str) -> np.ndarray:
        return np.asarray(
            pc.match_substring_regex(self.names, f"(^|[^a-z])({keywords})($|[^a-z])")
        )

    def is_wholly_named(self, keywords: str) -> np.ndarray:
        """Flag nodes with a name made of `keywords`, plus optional `LAYOUT_WORDS` and digits."""
        affix = f"({keywords}|{LAYOUT_WORDS}|[0-9]+)"
        pattern = f"({affix}[-_]*)*({keywords})([-_]*{affix})*"
        return np.asarray(
            pc.match_substring_regex(self.names, rf"(^|[^\w-]){pattern}($|[^\w-])")
        )

    def runs(self, mask: np.ndarray) -> list[np.ndarray]:
        """Return the indices of the text nodes selected by `mask`, grouped by page."""
        nodes = np.flatnonzero(mask & self.is_text)
        return np.split(nodes, np.searchsorted(nodes, self.offsets[:-1]))[1:]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        return self.forest.gathered(values.astype(float))


def _place(pages: PageBatch, mask: np.ndarray) -> list[np.ndarray]:
    """Flag nodes inside a `mask` node, ancestors of one, and the rest of a page that has one."""
    is_inside = pages.forest.inherited(mask)
    is_ancestor = pages.total(mask) > mask
    return [is_inside, is_ancestor, is_ancestor[pages.root] & ~is_inside & ~is_ancestor]


def _has_matching_sibling(pages: PageBatch) -> np.ndarray:
    """Flag nodes that share their tag and names with a sibling, such as comments in a thread."""
    names = pc.replace_substring_regex(pages.names, r"\d+", "")
    signature = (
        pc.binary_join_element_wise(pages.tag, names, " ").dictionary_encode().indices
    )
    group_key = pages.parent * len(signature) + signature.to_numpy()
    _, inverse, counts = np.unique(group_key, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _build_features(pages: PageBatch) -> np.ndarray:
    root = pages.root
    parent = pages.parent
    n_nodes = len(pages.root)
    text = pa.array(pages.text, pa.string())
    length = pc.utf8_length(text).to_numpy()
    short_text = pc.if_else(length <= SHORT_RUN, text, "")
    has_phrase = np.asarray(
        pc.match_substring_regex(short_text, BOILERPLATE_PHRASES, ignore_case=True)
    )
    tag_flags = [pages.has_tag(group) for group in TAG_GROUPS]
    is_container = ~np.any(tag_flags, axis=0)
    name_flags = [
        pages.is_named(keywords) for keywords in (CONTENT_NAMES, HEADER_NAMES)
    ]
    name_flags.append(pages.is_wholly_named(BOILERPLATE_NAMES))
    # A boilerplate keyword in a longer name ("has-sidebar", "side-effects") is only a weak signal.
    partial_match = pages.is_named(BOILERPLATE_NAMES) & ~name_flags[-1]
    is_heading = pages.has_tag("h1 h2 h3 h4 h5 h6")
    starts_with_heading = np.roll(is_heading & (parent == np.arange(n_nodes) - 1), -1)
    n_chars = pages.total(length)
    n_blocks = pages.total(pages.is_text)
    link_density = pages.total(pages.link_chars) / np.maximum(n_chars, 1)

    # Trust a boilerplate tag or name unless the element contains the headline.
    is_headline = pages.has_tag("h1") & (link_density < 0.5)
    has_headline = pages.total(is_headline) > 0
    is_boilerplate = (
        pages.has_tag("aside footer form nav") | name_flags[-1]
    ) & ~has_headline
    in_boilerplate = pages.forest.inherited(is_boilerplate)
    prose_chars = pages.total((length - pages.link_chars) * ~in_boilerplate)
    para_chars = np.bincount(parent, prose_chars * (n_blocks == 1), n_nodes) * (
        n_blocks > 1
    )
    max_para_chars = pages.forest.gathered(para_chars, np.maximum)[root]
    headlines_before = np.cumsum(is_headline)
    # The story root is the smallest element that contains both the headline and other prose.
    has_story = has_headline & (pages.total(prose_chars * is_headline) < prose_chars)
    is_story_root = has_story & (pages.total(has_story) == 1)
    is_repeated = _has_matching_sibling(pages)

    base_features = [
        np.log1p(np.minimum(n_chars / np.maximum(n_blocks, 1), 500)) / 3,
        prose_chars / np.maximum(prose_chars[root], 1),
        link_density,
        link_density > 0.6,
        pages.total(length * has_phrase) / np.maximum(n_chars, 1),
        pages.total(pages.controls).clip(max=1) / np.sqrt(np.maximum(n_blocks, 1)),
        has_headline,
        is_repeated,
        np.bincount(parent, n_chars * (is_repeated & is_container), n_nodes)
        / np.maximum(n_chars, 1),
        pc.binary_length(pages.names).to_numpy() > 0,
        np.ones(n_nodes),
    ]
    context_features = [
        is_boilerplate,
        in_boilerplate,
        partial_match & is_container & ~starts_with_heading & (n_blocks <= 3),
        partial_match & is_container,
        partial_match & (link_density > 0.3),
        starts_with_heading,
        is_heading
        * (
            para_chars[parent] + para_chars[parent[parent]] * (n_blocks[parent] <= 2)
            > 0
        ),
        is_heading * prose_chars[parent] / np.maximum(prose_chars[root], 1),
        is_heading[parent] * link_density,
        n_blocks == 0,
        has_headline[parent],
        has_headline[root]
        & ~has_headline
        & (headlines_before == headlines_before[root]),
        para_chars[parent] / np.maximum(max_para_chars, 1),
        *_place(pages, (para_chars == max_para_chars) & (max_para_chars > 0)),
        *_place(pages, is_story_root),
        *_place(pages, pages.has_tag("article") & ~in_boilerplate),
        *_place(pages, (pages.has_tag("main") | name_flags[0]) & ~in_boilerplate),
    ]
    # Cross the base features with node type, since the same value means different things in a
    # paragraph, a single-block container and a multi-block container.
    base_matrix = np.column_stack(base_features)
    type_masks = (
        np.ones(n_nodes),
        is_container & (n_blocks == 1),
        is_container & (n_blocks > 1),
    )
    return np.column_stack(
        [
            *tag_flags,
            *name_flags,
            *context_features,
            *(base_matrix * m[:, None] for m in type_masks),
        ]
    )


def _states(pages: PageBatch, main_texts: Sequence[str]) -> np.ndarray:
    """Label the nodes by aligning each page's text nodes with the lines of its main text."""
    is_main_text = np.zeros(len(pages.root), bool)
    for nodes, main_text in zip(pages.runs(pages.is_text), main_texts):
        blocks = [pages.text[node] for node in nodes]
        matcher = difflib.SequenceMatcher(
            None, blocks, main_text.split("\n"), autojunk=False
        )
        for start, _, size in matcher.get_matching_blocks():
            is_main_text[nodes[start : start + size]] = True
    n_matches = pages.total(is_main_text)
    states = np.where(n_matches > 0, CONTENT, BOILERPLATE)
    # The frame consists of the ancestors of the smallest element containing all of the main text.
    contains_all = (
        (n_matches > 0) & (n_matches == n_matches[pages.root]) & ~pages.is_text
    )
    children = pages.forest.children
    states[pages.parent[children[contains_all[children]]]] = FRAME
    return states


@dataclass(frozen=True)
class ExtractionModel:
    field: RandomField

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_pages: int = 1000, max_bytes: int = 8 * 2**20
    ) -> ExtractionModel:
        """Train on a sample of ``html`` and ``main_text``, capped by `max_pages` and `max_bytes`.

        Rows with a null are ignored. A model trained on no pages classifies nothing as content.
        """
        sample = bounded_sample(
            labelled_df.select("html", "main_text").dropna(),
            "html",
            max_pages,
            max_bytes,
        )
        return cls.from_examples(
            sample["html"].to_pylist(), sample["main_text"].to_pylist()
        )

    @classmethod
    def from_examples(
        cls, html: Sequence[str], main_texts: Sequence[str]
    ) -> ExtractionModel:
        pages = PageBatch(html)
        states = _states(pages, main_texts)
        return cls(
            RandomField.fit(pages.forest, _build_features(pages), states, 3, PENALTY)
        )

    def extract(self, html: Column | str) -> Column:
        """Return a struct of the main ``text`` and the counts of kept and dropped blocks.

        The text has one line per block, in page order. It is empty if the page is null, empty or
        has no article. Pages are never truncated.
        """
        return map_text_batches(self.extract_array, html, RESULT_SCHEMA, SLICE_BYTES)

    def extract_array(self, html: pa.Array) -> pa.StructArray:
        pages = PageBatch(html.to_pylist())
        is_content = (
            self.field.marginals(pages.forest, _build_features(pages))[:, CONTENT] > 0.5
        )
        kept_nodes = pages.runs(is_content)
        dropped_nodes = pages.runs(~is_content)
        texts = [
            "\n".join(pages.text[node] for node in nodes.tolist())
            for nodes in kept_nodes
        ]
        return to_struct_array(
            text=pa.array(texts, pa.string()),
            blocks_kept=pa.array(map(len, kept_nodes), pa.int32()),
            blocks_dropped=pa.array(map(len, dropped_nodes), pa.int32()),
        )
