"""Scoring documents by their passages, learned from labels of whole documents.

Attention-based multiple-instance learning: every passage is encoded from its bytes; gated
attention weighs the passages of a document, and a logistic output scores their weighted
sum.  Only documents have labels, so training itself finds which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerprint.llm.text import with_columns
from ledgerprint.session import ship_package
from ledgerprint.tables import materialize

PASSAGE_BYTES = 400
#: Labelled documents that training uses at most, and the bytes of their texts; it runs on the driver.
MAX_DOCUMENTS, MAX_BYTES = 3000, 32 << 20
CLASSES = 128
FEATURES = 2 * CLASSES + 2
HIDDEN, GATES = 24, 12
STEPS, RATE, DECAY = 200, 0.01, 1e-4
#: Bytes whose passages are worked on at a time; their features take about eighty times as much.
SLICE_BYTES = 2000 * PASSAGE_BYTES
#: Documents that a task scores at a time.
SLICE = 512


def passages(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of the encoded texts, and how many passages each text has.

    Features: shares of byte values (those over 126 are one class) and of hashed byte pairs,
    the share of distinct eight-byte runs, which is low in repetitive passages, and last how
    full the passage is.  An empty text has one passage, all zeros.
    """
    counts = np.array([max(1, -(-len(d) // PASSAGE_BYTES)) for d in data])
    lengths = np.array([len(d) for d in data])
    first = np.cumsum(counts) - counts
    start = np.cumsum(lengths) - lengths
    b = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    place = np.arange(len(b)) - np.repeat(start, lengths)
    # Bytes from each one to the end of its text: pairs and runs must not reach into the next text.
    left = np.repeat(lengths, lengths) - place
    passage = np.repeat(first, lengths) + place // PASSAGE_BYTES
    total = int(counts.sum())
    sizes = np.maximum(np.bincount(passage, minlength=total), 1)[:, None]
    single = np.bincount(passage * CLASSES + np.minimum(b, CLASSES - 1), minlength=total * CLASSES)
    pair = (b[:-1] * 31 + b[1:] * 7) * 2654435761 % (1 << 32) >> 25
    double = np.bincount((passage[:-1] * CLASSES + pair)[left[:-1] > 1], minlength=total * CLASSES)
    n = max(len(b) - 7, 0)
    rolling = np.zeros(n, np.uint64)
    for k in range(8):
        rolling = rolling << np.uint64(8) | b[k:k + n].astype(np.uint64)
    runs = np.sort(((rolling * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)
                    | passage[:n] << 24)[left[:n] > 7])
    distinct = np.bincount(runs[np.diff(runs, prepend=-1) != 0] >> 24, minlength=total)
    return np.hstack([np.sqrt(single.reshape(total, -1) / sizes), np.sqrt(double.reshape(total, -1) / sizes),
                      distinct[:, None] / sizes, np.bincount(passage, minlength=total)[:, None] / PASSAGE_BYTES]
                     ).astype(np.float32), counts


def passage_slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of every passage and the number of its text, in slices of about SLICE_BYTES.

    A longer text is cut between passages; each of its pieces also gets the next seven bytes,
    into which pairs and runs reach.
    """
    held: list[tuple[int, bytes, int]] = []
    size = 0

    def features() -> tuple[np.ndarray, np.ndarray]:
        x, counts = passages([piece for _, piece, _ in held])
        own = np.array([n for _, _, n in held])
        place = np.arange(len(x)) - np.repeat(np.cumsum(counts) - counts, counts)
        return x[place < np.repeat(own, counts)], np.repeat([number for number, _, _ in held], own)

    for number, text in enumerate(texts):
        data = text.encode()
        for at in range(0, max(1, len(data)), SLICE_BYTES):
            piece = data[at:at + SLICE_BYTES + 7]
            if held and size + len(piece) > SLICE_BYTES:
                yield features()
                held, size = [], 0
            held.append((number, piece, max(1, -(-min(len(data) - at, SLICE_BYTES) // PASSAGE_BYTES))))
            size += len(piece)
    if held:
        yield features()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """Weights of the encoder (W), the attention gates (V, U, w) and the output (c)."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(7)
        self.mean, self.spread = mean, spread
        self.weights = {name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in {
            "W": (FEATURES + 1, HIDDEN), "V": (HIDDEN, GATES), "U": (HIDDEN, GATES), "w": (GATES, 1), "c": (HIDDEN + 1, 1)}.items()}

    def _encoded(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """Each passage's encoding h and its attention e, before the passages of a document are compared."""
        p = self.weights
        # Shares in a short passage say less, so they count as nearer to the usual ones.
        x = np.hstack([(x - self.mean) / self.spread * np.sqrt(x[:, -1:]), np.ones((len(x), 1), np.float32)])
        h = np.tanh(x @ p["W"])
        t, s = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        return {"x": x, "h": h, "t": t, "s": s, "e": ((t * s) @ p["w"])[:, 0]}

    def _pooled(self, h: np.ndarray, e: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Attention a, weighted sum z and score y of documents whose passages lie one after the other."""
        first = np.cumsum(counts) - counts
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), counts))
        a = (e / np.repeat(np.add.reduceat(e, first), counts))[:, None]
        z = np.hstack([np.add.reduceat(a * h, first, axis=0), np.ones((len(counts), 1), np.float32)])
        return {"a": a, "z": z, "y": _sigmoid(z @ self.weights["c"])[:, 0]}

    def score(self, texts: list[str]) -> np.ndarray:
        """The texts' scores.  Only the passages' encodings are held for all of them, a quarter of the texts' size."""
        if not texts:
            return np.empty(0)
        parts = [(number, self._encoded(x)) for x, number in passage_slices(texts)]
        h, e = (np.concatenate([part[name] for _, part in parts]) for name in ("h", "e"))
        return self._pooled(h, e, np.bincount(np.concatenate([number for number, _ in parts])))["y"].astype(float)

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the mean log loss."""
        p = self.weights
        first = np.cumsum(counts) - counts
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        for step in range(1, STEPS + 1):
            f = self._encoded(x)
            f |= self._pooled(f["h"], f["e"], counts)
            dy = ((f["y"] - labels) / len(labels))[:, None].astype(np.float32)
            dz = np.repeat(dy @ p["c"][:-1].T, counts, axis=0)
            da = (dz * f["h"]).sum(axis=1, keepdims=True)
            de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), counts, axis=0))
            dgate = de @ p["w"].T
            dt, ds = dgate * f["s"] * (1 - f["t"] ** 2), dgate * f["t"] * f["s"] * (1 - f["s"])
            dh = (f["a"] * dz + dt @ p["V"].T + ds @ p["U"].T) * (1 - f["h"] ** 2)
            for name, slope in {"W": f["x"].T @ dh, "V": f["h"].T @ dt, "U": f["h"].T @ ds,
                                "w": (f["t"] * f["s"]).T @ de, "c": f["z"].T @ dy}.items():
                slope = slope + DECAY * p[name]
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                p[name] = (p[name] - RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            x = np.concatenate([x for x, _ in passage_slices(part.column(2).to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([x.astype(np.float16).tobytes()], pa.binary())], ["order", "label", "x"])


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """A model from the documents that ``labels`` marks 0 or 1.

    At most MAX_DOCUMENTS of them are used, chosen by a hash of the key, and of these as many as
    have MAX_BYTES together; those over a sixteenth of that are left out.  Rows with another or no
    label don't count.  Without any, all scores are near 0.5.
    """
    ship_package(docs.sparkSession)
    marked = labels.where(F.col(key).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("label"))
    chosen = marked.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64(key), key).limit(MAX_DOCUMENTS)
    body = F.coalesce(F.col(text), F.lit(""))
    labelled = materialize(
        docs.select(key, body.alias("text"), F.octet_length(body).cast("long").alias("size")).where(F.col("size") <= MAX_BYTES // 16)
        .join(F.broadcast(chosen), key).select(F.xxhash64(key).alias("order"), "label", "text", "size"), "labelled")
    fitting = labelled.select("order", F.sum("size").over(Window.orderBy("order")).alias("size")).where(F.col("size") <= MAX_BYTES)
    rows = (labelled.join(F.broadcast(fitting.select("order").distinct()), "order").select("order", "label", "text")
            .mapInArrow(_encode, "order long, label int, x binary").toPandas().sort_values(["order", "label"]))
    if not len(rows):
        return Model(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32))
    each = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in rows["x"]]
    x = np.concatenate(each).astype(np.float32)
    model = Model(x.mean(axis=0), x.std(axis=0) + 0.01)
    model.fit(x, np.array([len(e) for e in each]), rows["label"].to_numpy())
    return model


def score(docs: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the chance of label 1 as column ``to``, last; a column of that name is replaced.

    A null text counts as empty, and an empty one has a score like any other.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready = with_columns(docs, {to: F.coalesce(F.col(text), F.lit(""))})

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = shared.value.score(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.float64())], part.schema.names)

    return ready.mapInArrow(scored, with_columns(docs, {to: F.lit(0.0)}).schema)
