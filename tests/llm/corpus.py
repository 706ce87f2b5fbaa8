"""Small synthetic corpora and reference implementations of several operators."""

import random
from collections.abc import Iterable

from glidepath.operators.rows import create_literal_df

# Synthetic tokenizer edge cases: all kinds of whitespace, contractions, multiple scripts and a special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  blanks  \n\n\tand a tab \n",
    "it's I'll we've 'tis don't 'S",
    "no\u00a0 break\u2003 \u3000 \u0085 next\x1c \x1f line\r\n\r\nend",
    "naïve café 日本語 かな カナ “quoted” Ελληνικά русский 🙂👍🏽 \u0301",
    "before <|endoftext|> after",
    "1234567890 3.14 1,000 \x00 ---- ====",
    "a" * 3000,
    " " * 700 + "x",
    "long text with many words. " * 4000,
]


def make_documents_df(spark, texts: Iterable[str | None]):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def make_random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    """Generate text made of random words, each with two to four of the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
