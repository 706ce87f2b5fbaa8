"""Main text extraction by maximum subsequence segmentation (based on Pasternack and Roth, 2009).

A word's score is the probability that its token kind belongs to an article, and a tag's score is a scaled logarithm
of that probability. Words therefore score positive and tags negative, with a small penalty for prose tags and a large
one for layout tags. Probabilities are estimated from labelled pages, and one linear scan finds the best-scoring span.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm import markup
from glidepath.llm.batches import map_batches, map_column
from glidepath.llm.columns import utf8_text_col
from glidepath.llm.markup import Token
from glidepath.llm.sampling import sample_per_label

SAMPLE_PAGES = 2000

_INLINE = "#inline"
_TAG_SCALE = 2.0

# The prior probability that each token kind is inside an article, followed by the
# weight of that prior as a pseudocount.
_PRIOR_PROBABILITIES = {
    **dict.fromkeys(markup.BLOCK_TAGS, 0.2),
    **dict.fromkeys(markup.PARAGRAPH_TAGS, 0.97),
    **dict.fromkeys(markup.LIST_AND_TABLE_TAGS, 0.9),
    markup.WORDS: 0.9,
    markup.LINK_WORDS: 0.2,
    markup.INSET: 0.9,
    markup.FURNITURE: 0.1,
    _INLINE: 0.97,
    "a": 0.7,
    "section": 0.8,
    "article": 0.001,
    "main": 0.001,
}
_TOKEN_PSEUDOCOUNT = 20


def _token_feature(token: Token) -> str:
    return token.kind if token.kind in _PRIOR_PROBABILITIES else _INLINE


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total counts for each token kind, collected from labelled pages."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def scores(self) -> dict[str, float]:
        """Return the score that one token of each kind contributes to a span."""
        scores = {}
        for kind, prior in _PRIOR_PROBABILITIES.items():
            inside, total = self.counts.get(kind, (0, 0))
            prob = (inside + _TOKEN_PSEUDOCOUNT * prior) / (total + _TOKEN_PSEUDOCOUNT)
            scores[kind] = (
                prob
                if kind in (markup.WORDS, markup.LINK_WORDS)
                else _TAG_SCALE * math.log(prob)
            )
        return scores


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def article_of(html: str, scores: Mapping[str, float]) -> str:
    """Extract the main text of a single page."""
    tokens = markup.tokenise(html)
    span = find_max_subarray(
        [token.count * scores[_token_feature(token)] for token in tokens]
    )
    if span.start == span.stop:
        return ""
    # Expand to block boundaries: a link at either end of a paragraph can lower the score but is still part of it.
    start = next(
        (
            index
            for index in range(span.start, 0, -1)
            if tokens[index].kind in markup.BLOCK_TAGS
        ),
        0,
    )
    end = next(
        (
            index
            for index in range(span.stop, len(tokens))
            if tokens[index].kind in markup.BLOCK_TAGS
        ),
        None,
    )
    return markup.to_text(tokens[start:end])


def _find_labelled_span(tokens: list[Token], label: str) -> slice | None:
    """Return the token span from the label's first line to its last, or None unless all lines appear in order."""
    token_texts = ["".join(token.text.split()) for token in tokens]
    page_text = "".join(token_texts)
    end_offsets = list(accumulate(map(len, token_texts)))
    lines = ["".join(line.split()) for line in label.splitlines() if line.strip()]
    if not lines:
        return None
    start = end = page_text.find(
        label_text if (label_text := "".join(lines)) in page_text else lines[0]
    )
    for line in lines:
        if (end := page_text.find(line, max(end, 0))) < 0:
            return None
        end += len(line)
    return slice(
        bisect_right(end_offsets, start), bisect_right(end_offsets, end - 1) + 1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, total = Counter(), Counter()
    for page in (page for batch in batches for page in batch.to_pylist()):
        tokens = markup.tokenise(page["html"])
        if span := _find_labelled_span(tokens, page["main_text"]):
            # Count the tags that open the first paragraph and close the last as part of the article.
            is_boundary = [
                token.kind in markup.SECTION_TAGS
                or token.kind[0] == "#"
                and token.count > 0
                for token in tokens
            ]
            start = next(
                (
                    index + 1
                    for index in range(span.start - 1, -1, -1)
                    if is_boundary[index]
                ),
                0,
            )
            end = next(
                (
                    index
                    for index in range(span.stop, len(tokens))
                    if is_boundary[index]
                ),
                len(tokens),
            )
            for index, token in enumerate(tokens):
                total[_token_feature(token)] += token.count
                inside[_token_feature(token)] += token.count * (start <= index < end)
    if total:
        counts = [
            {"kind": kind, "inside": inside[kind], "total": total[kind]}
            for kind in total
        ]
        yield pa.RecordBatch.from_pylist(counts)


def fit_token_weights(
    labelled_df: DataFrame, html: str = "html", main_text: str = "main_text"
) -> TokenWeights:
    """Fit token weights on all labelled pages, skipping those whose label is null, empty or not found in the page."""
    pages_df = labelled_df.select(
        utf8_text_col(html).alias("html"), utf8_text_col(main_text).alias("main_text")
    )
    counts_df = (
        map_batches(pages_df, _count_tokens, "kind string, inside bigint, total bigint")
        .groupBy("kind")
        .sum()
    )
    return TokenWeights(
        {kind: (inside, total) for kind, inside, total in counts_df.collect()}
    )


def _extract_declared_article(html: str) -> str | None:
    tokens = markup.tokenise(html)
    for name in ("article", "main"):
        if (
            len(
                tag_indices := [
                    index for index, token in enumerate(tokens) if token.kind == name
                ]
            )
            == 2
        ):
            return markup.to_text(tokens[slice(*tag_indices)])
    return None


def _map_pages(
    pages: pa.Array, function: Callable[[str], str | None]
) -> list[pa.Array]:
    return [pa.array(map(function, pages.to_pylist()), pa.string())]


def generate_weak_labels(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, html: str = "html"
) -> DataFrame:
    """Weakly label a sample of at most `sample_pages` pages from an unlabelled crawl, as `html` and `main_text`.

    If a page has a single `article` or `main` element, its text is the label. Otherwise the label is null.
    """
    _, sample_df = sample_per_label(
        pages.select(F.lit("page").alias("label"), utf8_text_col(html).alias("html")),
        sample_pages,
    )
    label_pages = partial(_map_pages, function=_extract_declared_article)
    return map_column(
        sample_df, F.col("html"), label_pages, "main_text string", ["html"]
    )


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns and extracted `text` for each row, including duplicates. Existing `text` is replaced.

    This is a map-only transformation with no shuffle. Pages are parsed in full, even if long or malformed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line. The text
    is empty if the page is null, empty or has no words outside boilerplate. If spans tie on score, the first is used.
    """
    extract = partial(_map_pages, function=partial(article_of, scores=weights.scores()))
    return map_column(pages, utf8_text_col(html), extract, "text string", keep)
