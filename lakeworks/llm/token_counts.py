"""Token counts that follow edits by encoding only the touched parts of a text again."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeworks.llm.tokens import load_encoding, ranks_path
from lakeworks.sources.tables import read_table

LEAF_CHARS = 512
# A space after a character that isn't white space always starts a new pre-token, whatever stands around them.
SEAM = re.compile(r"\S ")
TREE = "chars array<int>, tokens array<int>"
EDITS = "array<struct<start:int,end:int,text:string>>"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}")


def cut_leaves(text: str, leaf_chars: int = LEAF_CHARS) -> Iterator[str]:
    """Parts of at least ``leaf_chars`` characters whose tokens don't depend on their neighbours."""
    at = 0
    while at < len(text):
        seam = SEAM.search(text, at + leaf_chars - 1)
        end = seam.start() + 1 if seam else len(text)
        yield text[at:end]
        at = end


class SumTree:
    """Binary tree of sums over a fixed number of leaves."""

    def __init__(self, values: list[int]):
        self.size = 1 << max(0, len(values) - 1).bit_length()
        self.sums = [0] * self.size + list(values) + [0] * (self.size - len(values))
        for node in range(self.size - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def total(self) -> int:
        return self.sums[1]

    def set(self, leaf: int, value: int) -> None:
        """Change a leaf and the sums above it."""
        node = self.size + leaf
        change = value - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2


class CountedText:
    """A text whose token count is kept up to date under edits.

    ``chars`` and ``tokens`` describe its leaves as made by :func:`cut_leaves`. Edits name positions
    in the original text, as a list of (start, end, replacement) that don't overlap.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int], encode):
        self.encode, self.encoded_chars = encode, 0
        self.starts, at = [], 0
        for length in chars:
            self.starts.append(at)
            at += length
        self.leaves = [text[a:a + n] for a, n in zip(self.starts, chars)] or [""]
        self.starts = self.starts or [0]
        self.tree = SumTree(list(tokens) or [0])

    def _joined(self, leaf: int, step: int) -> bool:
        """Merge the nearest leaf with text on one side into ``leaf`` if their border isn't a seam."""
        other = leaf + step
        while 0 <= other < len(self.leaves) and not self.leaves[other]:
            other += step
        if not 0 <= other < len(self.leaves) or not self.leaves[leaf]:
            return False
        left, right = sorted((leaf, other))
        if SEAM.match(self.leaves[left][-1] + self.leaves[right][0]):
            return False
        self.leaves[leaf] = self.leaves[left] + self.leaves[right]
        self.leaves[other] = ""
        self.tree.set(other, 0)
        return True

    def apply(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply all edits, then encode each touched leaf once."""
        touched = set()
        for start, end, new in sorted(edits, reverse=True):
            first, last = (max(0, bisect_right(self.starts, x) - 1) for x in (start, max(start, end - 1)))
            head, tail = self.leaves[first][:start - self.starts[first]], self.leaves[last][max(0, end - self.starts[last]):]
            for leaf in range(first + 1, last + 1):
                self.leaves[leaf] = ""
                self.tree.set(leaf, 0)
            self.leaves[first] = head + new + tail
            touched.difference_update(range(first + 1, last + 1))
            touched.add(first)
        for leaf in sorted(touched):
            if not self.leaves[leaf]:
                self.tree.set(leaf, 0)
                continue
            while self._joined(leaf, -1) or self._joined(leaf, 1):
                pass
        for leaf in touched:
            if self.leaves[leaf]:
                self.encoded_chars += len(self.leaves[leaf])
                self.tree.set(leaf, len(self.encode(self.leaves[leaf])))

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @property
    def lengths(self) -> dict[str, list[int]]:
        """The leaves that hold text, as in a column made by :func:`token_tree`."""
        held = [(len(leaf), self.tree.sums[self.tree.size + i]) for i, leaf in enumerate(self.leaves) if leaf]
        return {"chars": [chars for chars, _ in held], "tokens": [tokens for _, tokens in held]}


def edited(text: str, edits: list[tuple[int, int, str]]) -> str:
    """``text`` after edits that name positions in it."""
    for start, end, new in sorted(edits, reverse=True):
        text = text[:start] + new + text[end:]
    return text


def edited_text(text, edits):
    """Column form of :func:`edited`. Null texts stay null, and null edits change nothing."""

    @pandas_udf("string")
    def edit(texts: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or own is None else edited(t, [(e["start"], e["end"], e["text"] or "") for e in own])
                          for t, own in zip(texts, lists)], dtype=object)

    return edit(text, edits)


def token_tree(text, ranks: str | None = None):
    """Column with the leaves of a text: their lengths in characters and in tokens. Null texts have none."""
    path = ranks_path(ranks)

    @pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        encode = load_encoding(path).encode_ordinary
        leaves = [list(cut_leaves(t or "")) for t in texts]
        return pd.DataFrame({"chars": [[len(x) for x in own] for own in leaves],
                             "tokens": [[len(encode(x)) for x in own] for own in leaves]})

    return build(text)


def recount(text, tree, edits, ranks: str | None = None):
    """Column with a text's token count after ``edits``, how many characters had to be encoded for it, and its new tree.

    ``tree`` comes from :func:`token_tree` on the text before the edits, or from an earlier recount. With the new tree
    and :func:`edited_text`, more edits can follow. Null edits change nothing.
    """
    path = ranks_path(ranks)

    @pandas_udf(f"n_tokens long, encoded_chars long, {TREE}")
    def count(texts: pd.Series, trees: pd.DataFrame, lists: pd.Series) -> pd.DataFrame:
        encode, rows = load_encoding(path).encode_ordinary, []
        for value, chars, tokens, own in zip(texts, trees["chars"], trees["tokens"], lists):
            if own is None or not len(own):
                rows.append((int(sum(tokens)), 0, chars, tokens))
                continue
            counted = CountedText(value or "", list(map(int, chars)), list(map(int, tokens)), encode)
            counted.apply([(e["start"], e["end"], e["text"] or "") for e in own])
            rows.append((counted.tree.total(), counted.encoded_chars, *counted.lengths.values()))
        return pd.DataFrame(rows, columns=["n_tokens", "encoded_chars", "chars", "tokens"])

    return count(text, tree, edits)


def cleaning_edits(text: str) -> list[tuple[int, int, str]]:
    """Edits that mask e-mail addresses and drop lines equal to an earlier line of the text."""
    edits, seen, at = [], set(), 0
    for line in text.split("\n"):
        end = at + len(line)
        if line.strip() and line in seen:
            edits.append((at - 1, end, ""))
        else:
            seen.add(line)
            if "@" in line:
                edits += [(at + m.start(), at + m.end(), "[email]") for m in EMAIL.finditer(line)]
        at = end + 1
    return edits


def find_cleaning_edits(text):
    """Column form of :func:`cleaning_edits`."""

    @pandas_udf(EDITS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "text"), e)) for e in cleaning_edits(t or "")] for t in texts])

    return find(text)


def count_tokens(docs: DataFrame, edits=None, ranks: str | None = None) -> DataFrame:
    """Tokens of every document as stored (``n_tokens``) and after its edits (``n_tokens_edited``).

    ``edits`` is a column of edit lists; by default those that mask e-mail addresses and drop repeated
    lines. One row per input row; null texts count as empty and have no tokens.
    """
    counted = (docs.select("doc_id", F.col("text").alias("value"))
               .withColumn("tree", token_tree(F.col("value"), ranks))
               .withColumn("edits", find_cleaning_edits(F.col("value")) if edits is None else edits)
               .withColumn("after", recount(F.col("value"), F.col("tree"), F.col("edits"), ranks)))
    total = F.aggregate("tree.tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.select("doc_id", total.alias("n_tokens"), F.size("edits").alias("n_edits"),
                          F.col("after.n_tokens").alias("n_tokens_edited"), F.col("after.encoded_chars").alias("encoded_chars"))


def run_count_tokens(spark, root: str) -> DataFrame:
    """Token counts of all documents before and after masking addresses and dropping repeated lines."""
    return count_tokens(read_table(spark, root, "documents"))
