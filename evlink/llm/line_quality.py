"""Quality of documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by its shape (length, letter case,
symbols, repetition) and each step from line to line; Viterbi decoding finds a text's most likely
labels. A document is kept when content lines hold enough of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.llm import arrays

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words


def _class(characters) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[[ord(c) for c in characters]] = 1
    return table


_SYMBOL = _class(SYMBOLS)
_UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _class("0123456789")
_SHOUT = _class("!?")
_POINT = np.r_[np.ones(128, np.int32), np.zeros(64, np.int32), np.ones(64, np.int32)]  # first bytes of code points

FEATURES = ("bias", "length", "stutter", "symbols", "upper", "digits", "shouts", "repeats", "duplicate")


@dataclass(frozen=True)
class LineModel:
    """Weights of a two-label chain; label 1 is content."""

    emission: np.ndarray  # len(FEATURES) x 2
    transition: np.ndarray  # 2 x 2, from label to label

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely label of each line. Text i has the lines first[i] … first[i+1]-1."""
        scores, lengths = features @ self.emission, np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        at, longest = first[:-1][order], int(lengths.max(initial=0))
        running = np.searchsorted(-lengths[order], -np.arange(longest), "left")  # texts with more than t lines
        labels, back = np.zeros(len(features), np.int64), np.zeros((len(features), 2), np.int64)
        best = np.zeros((len(order), 2))
        for t in range(longest):
            n = running[t]
            line = at[:n] + t
            if t:
                paths = best[:n, :, None] + self.transition
                back[line] = paths.argmax(axis=1)
                best[:n] = paths.max(axis=1)
            best[:n] += scores[line]
        last = lengths[order] > 0
        labels[(at + lengths[order] - 1)[last]] = best[last].argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            line = at[:running[t]] + t
            labels[line - 1] = back[line, labels[line]]
        return labels


def measure(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words, code points in words, symbols, duplicate lines and repeated words. Per line:
    features and words; and each text's first line."""
    texts = len(starts) - 1
    begin, end, h, first = arrays.words(data, starts)
    of_word = np.repeat(np.arange(texts), np.diff(first))

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])

    points = sums(_POINT[data])
    in_words = sums(points[end] - points[begin])

    breaks = np.flatnonzero(data == 10)
    of_break = np.searchsorted(starts, breaks, "right") - 1
    of_line = np.concatenate([np.arange(texts), of_break])
    line = np.concatenate([starts[:-1], breaks + 1])
    order = np.lexsort((line, of_line))
    of_line, line = of_line[order], line[order]
    first_line = np.searchsorted(of_line, np.arange(texts + 1))
    stop = np.append(breaks, len(data))[np.searchsorted(breaks, line)]
    stop = np.minimum(stop, starts[of_line + 1])
    word_at = np.searchsorted(begin, line)
    line_words = np.searchsorted(begin, stop) - word_at

    # Words inside windows that the text holds twice or more.
    window = arrays.shingles(h, WINDOW)
    inside = np.flatnonzero(of_word[:len(window)] == of_word[WINDOW - 1:]) if len(window) else np.zeros(0, np.int64)
    _, which, count = np.unique(window[inside] ^ arrays.mix(of_word[inside].astype(np.uint64) + np.uint64(1)),
                                return_inverse=True, return_counts=True)
    again = inside[count[which.reshape(-1)] > 1]
    cover = np.zeros(len(h) + WINDOW + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    repeated = sums(np.cumsum(cover)[:len(h)] > 0)

    # Lines with a word that equal an earlier one: their words and everything between them agree.
    content = np.flatnonzero(line_words > 0)
    key = arrays.run_hashes(data, line[content], stop[content]) ^ arrays.mix(of_line[content].astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(key, return_index=True)
    duplicate = np.zeros(len(line), np.int64)
    duplicate[content] = 1
    duplicate[content[earliest]] = 0

    symbols = sums(_SYMBOL[data])
    per_text = np.stack([np.diff(first), in_words[first[1:]] - in_words[first[:-1]], symbols[starts[1:]] - symbols[starts[:-1]],
                         np.add.reduceat(np.append(duplicate, 0), first_line[:-1]) if texts else np.zeros(0, np.int64),
                         repeated[first[1:]] - repeated[first[:-1]]], axis=1)

    size = np.maximum(stop - line, 1)
    share = lambda total: (total[stop] - total[line]) / size
    last_word = word_at + line_words
    twice = np.zeros(len(h), bool)  # words equal to the one before them
    twice[1:] = (h[1:] == h[:-1]) & (of_word[1:] == of_word[:-1])
    per_word = lambda total: (total[last_word] - total[word_at]) / np.maximum(line_words, 1)
    features = np.stack([
        np.ones(len(line)), np.log1p(stop - line) / 5, per_word(sums(twice)),
        np.minimum((symbols[stop] - symbols[line]) / np.maximum(line_words, 1), 1),
        share(sums(_UPPER[data])), share(sums(_DIGIT[data])), np.minimum(5 * share(sums(_SHOUT[data])), 1),
        per_word(repeated), duplicate], axis=1)
    return per_text, features, line_words, first_line


def fit_lines(examples: list[tuple[np.ndarray, int]], steps: int = 300, rate: float = 0.5,
              ridge: float = 1e-4) -> LineModel:
    """Fit the chain by gradient ascent on its conditional likelihood, each weight at its own rate
    (Adagrad). An example is the feature matrix of one text's lines and the label of them all."""
    examples = [e for e in examples if len(e[0])]
    k = len(FEATURES)
    emission, transition = np.zeros((k, 2)), np.zeros((2, 2))
    if not examples:
        emission[0, 1] = 1.0
        return LineModel(emission, transition)
    longest = max(len(f) for f, _ in examples)
    x = np.zeros((len(examples), longest, k))
    for i, (f, _) in enumerate(examples):
        x[i, :len(f)] = f
    length = np.array([len(f) for f, _ in examples])
    mask = np.arange(longest) < length[:, None]
    y = np.array([label for _, label in examples])
    gold = np.eye(2)[y][:, None, :] * mask[..., None]
    gold_steps = np.zeros((2, 2))
    np.add.at(gold_steps, (y, y), length - 1)
    total = mask.sum()
    seen = [np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)]
    for _ in range(steps):
        s = x @ emission
        forward, backward = np.zeros_like(s), np.zeros_like(s)
        forward[:, 0] = s[:, 0]
        for t in range(1, longest):
            step = np.logaddexp(*(forward[:, t - 1, i, None] + transition[i] for i in (0, 1))) + s[:, t]
            forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = s[:, t + 1] + backward[:, t + 1]
            step = np.logaddexp(*(transition[:, j] + ahead[:, j, None] for j in (0, 1)))
            backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
        norm = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        p = np.exp(forward + backward - norm[:, None, None]) * mask[..., None]
        pair = np.exp(forward[:, :-1, :, None] + transition + (s + backward)[:, 1:, None, :] - norm[:, None, None, None])
        pair = (pair * mask[:, 1:, None, None]).sum(axis=(0, 1))
        slopes = (np.einsum("ntk,ntc->kc", x, gold - p) / total - ridge * emission,
                  (gold_steps - pair) / total - ridge * transition)
        for weights, slope, squares in zip((emission, transition), slopes, seen):
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
    return LineModel(emission, transition)


def train_line_model(documents: DataFrame, labels: DataFrame, sample: int = 1500, lines: int = 64, id_column: str = "doc_id",
                     text_column: str = "text", label_column: str = "quality") -> LineModel:
    """Learn from documents labelled good (1) or bad (0), whose lines all take their label.

    ``sample`` bounds the labelled documents used, taken at random but alike in every run; those of
    more than ``lines`` lines are left out. Rows with a null id, text or label are no examples. Without any, every line counts as content.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = arrays.utf8(batch.column(1))
            rows = []
            for lo, hi in arrays.slices(starts):
                _, features, _, first = measure(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo])
                rows += [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "features"])

    found = (texts.join(F.broadcast(chosen), "id")  # at most ``sample`` ids
             .select("label", "text").mapInArrow(features_of, "label int, features binary").collect())
    found = sorted((bytes(r.features), r.label) for r in found)
    return fit_lines([(np.frombuffer(f, np.float32).reshape(-1, len(FEATURES)).astype(float), y) 
                      for f, y in found if len(f) <= 4 * len(FEATURES) * lines])


def rate_documents(documents: DataFrame, model: LineModel, least_content: float = 0.5,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its measures and the verdict ``kept``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in five-word windows that the text
    holds twice or more), ``content_share`` (words in lines labelled content). ``base_failed``: fewer
    than ten words, or over a fifth of them repeated. A null or empty text has no words and fails;
    repeated rows are rated alike, and a null id changes nothing.
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats, share, failed, kept = _verdicts(batch.column(1), model, least_content)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(stats[:, i]) for i in range(5)], *map(pa.array, (share, failed, kept))],
                ["id", *columns, "content_share", "base_failed", "kept"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, " + "".join(f"{c} long, " for c in columns) + "content_share double, base_failed boolean, kept boolean"
    return rows.mapInArrow(rate, schema).withColumnRenamed("id", id_column)


def keep_good_documents(documents: DataFrame, model: LineModel, least_content: float = 0.5,
                        text_column: str = "text") -> DataFrame:
    """The rows that ``rate_documents`` keeps, with all their columns and without a shuffle."""
    at = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_verdicts(batch.column(at), model, least_content)[3]))

    return documents.mapInArrow(keep, documents.schema)


def _verdicts(texts: pa.Array, model: LineModel, least_content: float) -> tuple[np.ndarray, ...]:
    data, starts = arrays.utf8(texts)
    stats, share = [np.zeros((0, 5), np.int64)], [np.zeros(0)]
    for lo, hi in arrays.slices(starts):
        s, features, line_words, first = measure(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo])
        content = np.r_[0, np.cumsum(line_words * model.decode(features, first))]
        stats.append(s)
        share.append((content[first[1:]] - content[first[:-1]]) / np.maximum(s[:, 0], 1))
    stats, share = np.concatenate(stats), np.concatenate(share)
    failed = (stats[:, 0] < 10) | (100 * stats[:, 4] > 20 * stats[:, 0])
    return stats, share, failed, ~failed & (share >= least_content)
