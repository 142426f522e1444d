"""Text quality from a small byte-level convolutional network in numpy.

Learned filters slide over the bytes of a whole text. Their responses are max-pooled over chunks of
512 bytes that overlap by half, every chunk gets a logit from its pooled responses, and the mean and
the lowest logit of a text's chunks combine into one probability. Training needs labels and a
bounded number of texts; scoring is one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.words import slices, text_buffers

HALF = 256       # chunks are two halves long and start at every half
WIDTH = 8        # bytes a filter sees
STRIDE = 2       # bytes between two places of a filter
CHUNK = 2 * HALF + WIDTH - STRIDE  # bytes that the filters see of a chunk
SIZES = {"codes": 6, "filters": 24}


@dataclass
class Network:
    """Weights: byte codes, filters with their biases, chunk output, and how chunks combine."""
    codes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    combine: np.ndarray

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every place of each row of bytes (rows, places, filters)."""
        return np.maximum(_windows(self.codes[data]) @ self.filters + self.bias, 0)

    def chunk_logits(self, data: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Logits of the chunks of texts laid out in ``blocks`` halves each, in order."""
        pooled = np.empty((len(data) // HALF, self.bias.size), np.float32)
        tail = np.append(data, np.zeros(WIDTH, np.uint8))
        for at in range(0, len(pooled), 256):
            rows = np.lib.stride_tricks.sliding_window_view(tail, HALF + WIDTH - STRIDE)[::HALF][at:at + 256]
            pooled[at:at + 256] = self.responses(rows).max(axis=1)
        last = np.cumsum(blocks) - 1
        following = np.minimum(np.arange(len(pooled)) + 1, len(pooled) - 1)
        following[last] = np.where(blocks > 1, last - 1, last)  # the end of a text is seen with the half before
        return np.maximum(pooled, pooled[following]) @ self.output[:-1] + self.output[-1]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Probability of the label 1 for every whole text; null counts as empty."""
        raw, bounds = text_buffers(column)
        lengths = np.diff(bounds)
        blocks = (lengths + WIDTH) // HALF + 1
        first = np.cumsum(blocks) - blocks
        data = np.zeros(int(blocks.sum()) * HALF, np.uint8)
        data[np.arange(len(raw)) + np.repeat(first * HALF - bounds[:-1], lengths)] = raw
        logits = self.chunk_logits(data, blocks)
        mean, low = np.add.reduceat(logits, first) / blocks, np.minimum.reduceat(logits, first)
        return _sigmoid(self.combine[0] * mean + self.combine[1] * low + self.combine[2])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _windows(codes: np.ndarray) -> np.ndarray:
    """Codes of ``WIDTH`` neighbouring bytes side by side, at every ``STRIDE``-th place."""
    rows, length, size = codes.shape
    places = (length - WIDTH) // STRIDE + 1
    s = codes.strides
    view = np.lib.stride_tricks.as_strided(codes, (rows, places, WIDTH * size), (s[0], s[1] * STRIDE, s[2]))
    return np.ascontiguousarray(view)


class _Adam:
    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.first = [np.zeros_like(w) for w in weights]
        self.second = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, m, v in zip(self.weights, gradients, self.first, self.second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(v / (1 - 0.99 ** self.step)) + 1e-7)


def fit(chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray, steps: int = 900, batch: int = 128,
        seed: int = 7) -> Network:
    """Train on ``chunks`` of texts (rows of bytes); ``owner`` is each chunk's text, ``labels`` are per text."""
    random = np.random.default_rng(seed)
    d, f = SIZES["codes"], SIZES["filters"]
    scaled = lambda *shape, by: (random.normal(size=shape) * by).astype(np.float32)
    net = Network(scaled(256, d, by=0.5), scaled(WIDTH * d, f, by=(WIDTH * d) ** -0.5), np.zeros(f, np.float32),
                  scaled(f + 1, by=0.1), np.array([1.0, 0.0, 0.0]))
    if len(np.unique(labels)) < 2:  # nothing to tell apart: score the share of the label
        net.output[:] = 0
        net.combine = np.array([0.0, 0.0, 0.0 if not len(labels) else 20.0 * labels.mean() - 10.0])
        return net
    target = labels[owner].astype(np.float32)
    by_label = [np.flatnonzero(target == v) for v in (0, 1)]
    adam = _Adam([net.codes, net.filters, net.bias, net.output], 0.004)
    for step in range(steps):
        adam.rate = 0.004 * (1 - 0.9 * step / steps)
        rows = np.concatenate([random.choice(own, batch // 2) for own in by_label])
        data = chunks[rows]
        response = net.responses(data)
        place = response.argmax(axis=1)
        pooled = np.take_along_axis(response, place[:, None], 1)[:, 0]
        error = ((_sigmoid(pooled @ net.output[:-1] + net.output[-1]) - target[rows]) / batch).astype(np.float32)
        back = error[:, None] * net.output[:-1] * (pooled > 0)
        seen = data[np.arange(len(rows))[:, None, None], STRIDE * place[:, :, None] + np.arange(WIDTH)]
        codes = net.codes[seen].reshape(len(rows), f, -1)
        to_codes = np.zeros_like(net.codes)
        np.add.at(to_codes, seen.reshape(-1), (back[:, :, None] * net.filters.T).reshape(-1, d))
        adam.update([to_codes, np.einsum("bf,bfk->kf", back, codes), back.sum(axis=0),
                     np.append(error @ pooled, error.sum()).astype(np.float32)])
    net.combine = _fit_combination(net, chunks, owner, labels)
    return net


def _fit_combination(net: Network, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the mean and the lowest chunk logit of each text."""
    logits = np.concatenate([net.responses(chunks[at:at + 256]).max(axis=1) for at in range(0, len(chunks), 256)])
    logits = logits @ net.output[:-1] + net.output[-1]
    low = np.full(len(labels), np.inf)
    np.minimum.at(low, owner, logits)
    x = np.stack([np.bincount(owner, logits, len(labels)) / np.bincount(owner, minlength=len(labels)), low,
                  np.ones(len(labels))], axis=1)
    weights = np.array([1.0, 0.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        weights -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-2 * weights)
    return weights


def _chunk_sampler(most: int):
    """Up to ``most`` evenly spread chunks of every text, padded with zeros."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode()
                last = max(0, len(data) + WIDTH - 2 * HALF)
                starts = np.unique(np.linspace(0, last, min(most, last // HALF + 1)).astype(int) // STRIDE * STRIDE)
                chunks.append([data[a:a + CHUNK].ljust(CHUNK, b"\0") for a in starts])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chunks, pa.list_(pa.binary())),
                                              batch.column("label")], names=["id", "chunks", "label"])
    return sample


def train(documents: DataFrame, labels: DataFrame, label_column: str = "quality", max_texts: int = 4000,
          max_chunks: int = 12) -> Network:
    """Fit the network to labelled documents.

    Learns from at most ``max_texts`` labelled documents, chosen by a hash of their id, and at most
    ``max_chunks`` chunks of each. Rows without an id or label are left out. If no label belongs to a
    document, every text scores 0.5.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label_column).isNotNull())
              .select(F.col("doc_id").alias("id"), F.col(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_texts))
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    # At most ``max_texts`` rows are broadcast.
    rows = (texts.join(F.broadcast(chosen), "id").select(F.col("id").cast("long"), "text", "label")
            .mapInArrow(_chunk_sampler(max_chunks), "id long, chunks array<binary>, label int").collect())
    rows.sort(key=lambda r: r["id"])
    owner = np.repeat(np.arange(len(rows)), [len(r["chunks"]) for r in rows])
    data = np.frombuffer(b"".join(bytes(c) for r in rows for c in r["chunks"]), np.uint8)
    return fit(data.reshape(len(owner), CHUNK), owner, np.array([r["label"] for r in rows], np.float64))


def score(documents: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every document; null and empty texts get the score of no text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 20):
                found = network.probabilities(rows.column("text")).astype(np.float64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], names=["doc_id", "score"])
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def keep_above(documents: DataFrame, network: Network, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``least``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text_column, 1 << 20):
                yield rows.filter(pa.array(network.probabilities(rows.column(text_column)) >= least))
    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, from which no label is learned."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from ``labels`` outside the held-out third."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    network = train(documents, labels.where(~held_out()))
    return score(documents, network).select("doc_id", held_out().alias("held_out"), "score",
                                            (F.col("score") >= 0.5).cast("int").alias("predicted"))
