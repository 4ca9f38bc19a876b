"""Update token counts incrementally after edits, without re-encoding the full text.

Each document stores a segment tree alongside its text. Leaves are runs of whole pre-tokens, and
each node holds the code point and token counts of its subtree. An edit locates its leaves by code
point offset, re-encodes them with one character of context on each side, and propagates the sums
to the root. Trees are ordinary columns, so they are stored with the corpus and add no shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, lit, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybook.functions.names import column
from daybook.llm.frames import unpack_rows, row_struct
from daybook.llm.tokenizer import Tokenizer
from daybook.operators.skew import salted_lookup_join

LEAF_CHARS = 512

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>, checksum: bigint>"
_EDIT_METRICS = ("unedited_tokens", "encoded_chars", "skipped_edits")
_EDIT_RESULT_SCHEMA = f"text string, tree {_TREE_SCHEMA}, " + ", ".join(
    f"{name} bigint" for name in _EDIT_METRICS
)


@dataclass
class TokenTree:
    """A segment tree in heap order: node 1 is the root, node `i` has children `2i` and `2i + 1`."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, segments: Iterable[tuple[int, int]]) -> "TokenTree":
        """Build a tree from (code point count, token count) pairs, padded with empty leaves."""
        segments = list(segments)
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls([0] * 2 * num_leaves, [0] * 2 * num_leaves)
        tree._assign(num_leaves, 2 * num_leaves - 1, segments)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the code point at `position`."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, segments: Sequence[tuple[int, int]]
    ) -> None:
        """Replace leaves `first` through `last`, rebuilding the tree if `segments` do not fit."""
        if len(segments) <= last - first + 1:
            self._assign(first, last, segments)
            return
        nodes = list(zip(self.chars, self.tokens))
        leaves = [*nodes[len(nodes) // 2 : first], *segments, *nodes[last + 1 :]]
        rebuilt = TokenTree.over(leaf for leaf in leaves if leaf[0])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _assign(
        self, first: int, last: int, segments: Sequence[tuple[int, int]]
    ) -> None:
        padded = [*segments, *[(0, 0)] * (last - first + 1 - len(segments))]
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*padded)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def edit_text(
    text: str,
    tree: TokenTree,
    start: int,
    end: int,
    replacement: str,
    tokenizer: Tokenizer,
) -> tuple[str, int]:
    """Replace `text[start:end]` and update the tree. Return the new text and re-encoded length."""
    first, first_start = tree.locate(max(start - 1, 0))
    last, last_start = tree.locate(min(end, max(len(text) - 1, 0)))
    region = (
        text[first_start:start]
        + replacement
        + text[end : last_start + tree.chars[last]]
    )
    # Leaves may grow to twice their target length before more are allocated.
    chars_per_leaf = -(-len(region) // (last - first + 1))
    min_chars = (
        max(chars_per_leaf, LEAF_CHARS)
        if chars_per_leaf <= 2 * LEAF_CHARS
        else LEAF_CHARS
    )
    tree.replace(first, last, list(tokenizer.segments(region, min_chars)))
    return text[:start] + replacement + text[end:], len(region)


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` and the `token_tree` used by `apply_edits` to every row.

    Text is encoded in full regardless of length, and null or empty text has 0 tokens. Duplicate
    rows get the same count. Existing columns with the same names are overwritten.
    """
    tree_type = to_arrow_type(DataType.fromDDL(_TREE_SCHEMA))

    @arrow_udf(_TREE_SCHEMA)
    def build_trees(texts: pa.Array) -> pa.Array:
        strings = (text.as_py() or "" for text in texts)
        trees = [
            _serialize_tree(_build_tree(text, tokenizer), text, tokenizer)
            for text in strings
        ]
        return pa.array(trees, tree_type)

    tree = col("tree")
    with_trees = documents.select(
        row_struct(), build_trees(column(text_column)).alias("tree")
    )
    return unpack_rows(
        with_trees, n_tokens=tree["tokens"][1].cast("bigint"), token_tree=tree
    )


def attach_edits(
    documents: DataFrame, edits: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add an `edits` array from a table with the id, `edit_no`, `start`, `end` and `replacement`.

    Edits are deduplicated and sorted by `edit_no`, with the other columns as tie-breakers. Edits
    with a null id or no matching document are dropped.
    """
    edit = struct("edit_no", "start", "end", "replacement")
    edits_by_document = edits.groupBy(column(id_column).alias("id")).agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    keyed = documents.select(column(id_column).alias("id"), row_struct())
    return unpack_rows(
        salted_lookup_join(keyed, edits_by_document, ["id"]), edits=col("edits")
    )


def apply_edits(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Apply each row's `edits` and update its text, `n_tokens` and `token_tree`.

    Each edit replaces the zero-based code point range [`start`, `end`) in the text produced by the
    preceding edits. A null replacement deletes the range. Edits with a null or invalid range are
    counted in `skipped_edits`. `unedited_tokens` is the token count before editing, and
    `encoded_chars` is the number of code points re-encoded for the edits. Null text is treated as
    empty and stays null if there are no edits. The `token_tree` is rebuilt first if it is missing,
    null, of the wrong type, or was built for a different text or vocabulary. Other columns,
    including `edits`, pass through.
    """
    result_type = to_arrow_type(DataType.fromDDL(_EDIT_RESULT_SCHEMA))

    @arrow_udf(_EDIT_RESULT_SCHEMA)
    def apply_batch_edits(
        texts: pa.Array, trees: pa.Array, edits: pa.Array
    ) -> pa.Array:
        rows = zip(texts, trees.to_pylist(), edits.to_pylist())
        results = (
            _apply_row_edits(text.as_py(), *rest, tokenizer) for text, *rest in rows
        )
        return pa.array(results, result_type, size=len(texts))

    result = col("outcome")
    has_trees = (
        "token_tree",
        DataType.fromDDL(_TREE_SCHEMA).simpleString(),
    ) in documents.dtypes
    tree = col("token_tree") if has_trees else lit(None).cast(_TREE_SCHEMA)
    edited = documents.select(
        row_struct(),
        apply_batch_edits(column(text_column), tree, "edits").alias("outcome"),
    )
    return unpack_rows(
        edited,
        **{text_column: result["text"]},
        n_tokens=result["tree"]["tokens"][1].cast("bigint"),
        token_tree=result["tree"],
        **{name: result[name] for name in _EDIT_METRICS},
    )


def _build_tree(text: str, tokenizer: Tokenizer) -> TokenTree:
    return TokenTree.over(tokenizer.segments(text, LEAF_CHARS))


def _serialize_tree(tree: TokenTree, text: str, tokenizer: Tokenizer) -> dict:
    return {**vars(tree), "checksum": tokenizer.checksum(text)}


def _apply_row_edits(
    original_text: str | None,
    serialized_tree: dict | None,
    edits: list | None,
    tokenizer: Tokenizer,
) -> dict:
    text = original_text or ""
    encoded_chars = 0
    skipped_edits = 0
    if serialized_tree and serialized_tree["checksum"] == tokenizer.checksum(text):
        tree = TokenTree(serialized_tree["chars"], serialized_tree["tokens"])
    else:
        tree = _build_tree(text, tokenizer)
    unedited_tokens = tree.tokens[1]
    for edit in edits or ():
        start, end = (edit["start"], edit["end"]) if edit else (None, None)
        if start is None or end is None or not 0 <= start <= end <= len(text):
            skipped_edits += 1
            continue
        text, length = edit_text(
            text, tree, start, end, edit["replacement"] or "", tokenizer
        )
        encoded_chars += length
    serialized_tree = _serialize_tree(tree, text, tokenizer)
    if original_text is None and not text:
        text = None
    return {
        "text": text,
        "tree": serialized_tree,
        **dict(zip(_EDIT_METRICS, (unedited_tokens, encoded_chars, skipped_edits))),
    }
