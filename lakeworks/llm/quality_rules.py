"""Rejecting junk documents by fixed rules and an isolation forest over rule statistics."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeworks.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CAPITALS, ASCII = bytes(range(65, 91)), bytes(range(128))
# Up to so many words, a set of a text's windows is small enough to look for repeats in it.
WINDOWS_IN_SET = 100_000


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    if len(words) <= size:
        return 0
    # Most texts repeat no window, which a set tells faster than sorting does.
    if len(words) <= WINDOWS_IN_SET and len(set(zip(*(words[first:] for first in range(size))))) == len(words) - size + 1:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    window = word
    for step in range(1, size):
        window = np.unique(window[:-1] * len(numbers) + word[step:], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for step in range(size):
        covered[step:step + len(window)] |= repeated
    return int(covered.sum())


def capital_letters(text: str, encoded: bytes) -> int:
    """Upper-case characters of a text, given with its UTF-8 bytes; only those beyond ASCII are looked at one by one."""
    capitals = len(encoded) - len(encoded.translate(None, CAPITALS))
    if len(encoded) == len(text):
        return capitals
    return capitals + sum(map(str.isupper, encoded.translate(None, ASCII).decode("utf-8", "surrogatepass")))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in :data:`COUNTS` for a whole text; all zero for null or empty text.

    Words are runs of anything but ASCII white space. A repeated line holds a word and equals an earlier line.
    """
    if not text:
        return (0,) * len(COUNTS)
    encoded = text.encode("utf-8", "surrogatepass")
    words = encoded.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words), capital_letters(text, encoded), len(lines))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """The fixed rules: too few words, or too many words in repeated three-word windows."""
    words, repeated = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def rule_shares(counts: np.ndarray) -> np.ndarray:
    """Statistics that don't grow with the text: characters, symbols, repeated words and capitals per word, repeated lines per line.

    Square roots give small shares, where good and bad texts part, more of the range.
    """
    words, chars, symbols, dup_lines, repeated, upper, lines = counts.astype(float).T
    words = np.maximum(words, 1)
    return np.sqrt(np.column_stack((chars / words, symbols / words, repeated / words, upper / words, dup_lines / np.maximum(lines, 1))))


@dataclass(frozen=True)
class IsolationForest:
    """Random splits stored by level: node ``i`` has children ``2i+1`` and ``2i+2``."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    threshold: float = 1.0

    @staticmethod
    def expected_length(rows: int) -> float:
        """Mean path length of an unsuccessful search in a random tree over ``rows`` rows."""
        return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows

    @classmethod
    def fit(cls, good: np.ndarray, every: np.ndarray, trees: int = 128, sample: int = 1024, seed: int = 7) -> IsolationForest:
        """Grow each tree on ``sample`` random rows of ``good``, down to depth log2(sample).

        Splits are drawn over the range of ``every`` row in the node's part of space, not only of its good rows. So
        a statistic that all good rows share, such as no symbols at all, still isolates those that differ.
        """
        rng = np.random.default_rng(seed)
        sample = min(sample, len(good))
        depth = max(1, int(np.ceil(np.log2(max(2, sample)))))
        low, high = np.quantile(every, (0.005, 0.995), axis=0)
        columns = np.flatnonzero(high > low)
        feature = np.full((trees, 2 ** (depth + 1) - 1), -1)
        split, length = np.zeros(feature.shape), np.zeros(feature.shape)
        for tree in range(trees):
            todo = [(0, 0, good[rng.choice(len(good), sample, replace=False)], low, high)]
            while todo:
                node, level, own, least, most = todo.pop()
                if len(own) < 2 or level == depth or not len(columns):
                    length[tree, node] = level + cls.expected_length(len(own))
                    continue
                column = rng.choice(columns)
                at = rng.uniform(least[column], most[column])
                feature[tree, node], split[tree, node] = column, at
                left, below, above = own[:, column] <= at, most.copy(), least.copy()
                below[column] = above[column] = at
                todo += [(2 * node + 1, level + 1, own[left], least, below), (2 * node + 2, level + 1, own[~left], above, most)]
        return cls(feature, split, length / max(1.0, cls.expected_length(sample)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: the shorter its mean path, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length):
            node = np.zeros(len(rows), int)
            while (inner := feature[node] >= 0).any():
                right = rows[every, feature[node]] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2 ** (-total / len(self.feature))


def calibrate(scores: np.ndarray, good: np.ndarray, max_loss: float) -> float:
    """Score above which documents go: as low as possible while at most ``max_loss`` of the good rows lie above it."""
    own = np.sort(scores[good])
    return float(own[min(len(own) - 1, int(np.ceil(len(own) * (1 - max_loss))) - 1)]) if len(own) else 1.0


LABELLED_ROWS = 20_000
MAX_LOSS = 0.001
VERDICT = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean"


def fit_forest(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, max_loss: float = MAX_LOSS) -> IsolationForest | None:
    """Forest and threshold from labelled documents (``doc_id``, ``quality`` 1 for good and 0 for junk).

    At most ``labelled_rows`` labels are used, chosen by a hash of their id; their texts are read whole.
    Those that fail the fixed rules don't count. At most a share ``max_loss`` of the good ones lies above
    the threshold. Without good labelled documents there is no forest.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", statistics(F.col("text")).alias("s")).select("quality", "s.*").toPandas()
    rows = rows.sort_values(list(rows.columns))  # the order of arrival must not matter
    counts, good = rows[list(COUNTS)].to_numpy(), rows["quality"].to_numpy() == 1
    passed = ~base_failed(counts)
    shares, good = rule_shares(counts[passed]), good[passed]
    if not good.any():
        return None
    forest = IsolationForest.fit(shares[good], shares)
    return replace(forest, threshold=calibrate(forest.score(shares), good, max_loss))


def statistics(text, forest: IsolationForest | None = None):
    """Column with a text's counts, whether it fails the fixed rules, and whether it is kept."""

    @pandas_udf(VERDICT)
    def compute(texts: pd.Series) -> pd.DataFrame:
        counts = np.array([text_statistics(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        failed = base_failed(counts)
        kept = ~failed
        if forest is not None and kept.any():
            kept[kept] = forest.score(rule_shares(counts[kept])) <= forest.threshold
        return pd.DataFrame(counts, columns=list(COUNTS)).assign(base_failed=failed, kept=kept)

    return compute(text)


def judge_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Counts and verdict for every document, one row per input row.

    A null or empty text has no words, so it fails the fixed rules. Without labels these decide alone.
    """
    forest = fit_forest(docs, labels, **options)
    return docs.select("doc_id", statistics(F.col("text"), forest).alias("s")).select("doc_id", "s.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` that both the fixed rules and the forest accept, with all their columns."""
    return docs.filter(statistics(F.col("text"), fit_forest(docs, labels, **options))["kept"])


def run_judge_documents(spark, root: str) -> DataFrame:
    """Quality verdict on every document, calibrated on the labelled ones."""
    verdicts = judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return verdicts.drop("n_upper", "n_lines")
