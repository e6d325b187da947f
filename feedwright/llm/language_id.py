"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads a text's bytes forwards and backwards in stretches of 64, gives every position a
probability for each language, and averages them over the whole text.  It is trained here in numpy,
by backpropagation through time, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedwright.config import read_table
from feedwright.llm.learning import held_out, labelled_texts

#: Training texts of each language, at most.
SAMPLE = 400
STRETCH = 64
#: Stretches that step together: small enough for the processor's cache.
TOGETHER = 2048
UNITS = 8
STEPS, BATCH, TRAINED = 350, 256, 32
NO_LANGUAGE = "und"

#: Letters, and number signs such as a half or a Roman eight, which ``has_letter`` tells from them.
_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """One gated recurrent layer; its input weights are a table with a row for each byte."""

    def __init__(self, random: np.random.Generator, units: int = UNITS):
        def shape(*n: int) -> np.ndarray:
            return random.normal(0, 0.3, n).astype(np.float32)

        self.weights = {"gate_in": shape(256, 2 * units), "new_in": shape(256, units),
                        "gate": shape(units, 2 * units), "new": shape(units, units)}
        self.units = units

    def states(self, data: np.ndarray, kept: list | None = None) -> np.ndarray:
        """The state after each of the steps in ``data`` (steps, stretches); ``kept`` gathers what training needs."""
        w, units = self.weights, self.units
        state = np.zeros((data.shape[1], units), np.float32)
        states = np.empty((*data.shape, units), np.float32)
        for step, byte in enumerate(data):
            gates = _sigmoid(np.take(w["gate_in"], byte, axis=0) + state @ w["gate"])
            hold, reset = gates[:, :units], gates[:, units:]
            inner = state @ w["new"]
            new = np.tanh(np.take(w["new_in"], byte, axis=0) + reset * inner)
            if kept is not None:
                kept.append((state, gates, inner, new))
            state = new + hold * (state - new)
            states[step] = state
        return states

    def slopes(self, data: np.ndarray, kept: list, outer: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time: gradients of the weights, given those of all states."""
        w, units = self.weights, self.units
        gate_in, new_in = np.empty((*data.shape, 2 * units), np.float32), np.empty((*data.shape, units), np.float32)
        found = {"gate": np.zeros_like(w["gate"]), "new": np.zeros_like(w["new"])}
        flow = np.zeros((data.shape[1], units), np.float32)
        for step in range(len(data) - 1, -1, -1):
            state, gates, inner, new = kept[step]
            hold, reset = gates[:, :units], gates[:, units:]
            flow = flow + outer[step]
            to_new = flow * (1 - hold) * (1 - new * new)
            to_gates = np.hstack([flow * (state - new), to_new * inner]) * gates * (1 - gates)
            to_inner = to_new * reset
            found["gate"] += state.T @ to_gates
            found["new"] += state.T @ to_inner
            gate_in[step], new_in[step] = to_gates, to_new
            flow = flow * hold + to_gates @ w["gate"].T + to_inner @ w["new"].T
        order = np.argsort(data.ravel(), kind="stable")
        byte, first = np.unique(data.ravel()[order], return_index=True)
        for name, slope in (("gate_in", gate_in), ("new_in", new_in)):
            found[name] = np.zeros_like(w[name])
            found[name][byte] = np.add.reduceat(slope.reshape(len(order), -1)[order], first)
        return found


@dataclass
class LanguageModel:
    """Both directions, the output weights and the languages in the order of the outputs."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: dict[str, np.ndarray]

    def chances(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at each position of ``data`` (steps, stretches)."""
        out = self.output
        raw = self.forward.states(data) @ out["forward"] + self.backward.states(data[::-1])[::-1] @ out["backward"] + out["bias"]
        raw = np.exp(raw - raw.max(axis=2, keepdims=True))
        return raw / raw.sum(axis=2, keepdims=True)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """Language, its mean probability over each whole text, and the mean of each position's highest; ``und`` and 0 without a letter."""
        coded = [t.encode("utf-8", "surrogatepass") if t and self.languages and has_letter(t) else b"" for t in texts]
        sizes = np.array([len(c) for c in coded])
        stretches = -(-sizes // STRETCH)
        data = np.frombuffer(b"".join(c.ljust(int(n) * STRETCH) for c, n in zip(coded, stretches, strict=True)), np.uint8).reshape(-1, STRETCH)
        ends = np.cumsum(stretches)
        filled = np.full(len(data), STRETCH)
        filled[ends[sizes > 0] - 1] = (sizes - (stretches - 1) * STRETCH)[sizes > 0]
        sums = np.zeros((len(data) + 1, len(self.languages) + 1))
        for at in range(0, len(data), TOGETHER):
            part = np.ascontiguousarray(data[at:at + TOGETHER].T)
            there = np.arange(STRETCH)[:, None] < filled[at:at + TOGETHER]
            chances = self.chances(part) * there[:, :, None]
            sums[at + 1:at + 1 + part.shape[1], :-1] = chances.sum(axis=0)
            sums[at + 1:at + 1 + part.shape[1], -1] = chances.max(axis=2).sum(axis=0)
        sums = np.cumsum(sums, axis=0)
        found = []
        for start, end, size in zip(ends - stretches, ends, sizes, strict=True):
            *mean, sure = np.minimum(1.0, (sums[end] - sums[start]) / max(size, 1)).tolist()
            found.append((self.languages[int(np.argmax(mean))], max(mean), sure) if size else (NO_LANGUAGE, 0.0, 0.0))
        return found


def train(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Train on random stretches of labelled texts, every language equally often, with Adam."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    model = LanguageModel(languages, Direction(random), Direction(random), {
        "forward": np.zeros((UNITS, len(languages)), np.float32), "backward": np.zeros((UNITS, len(languages)), np.float32),
        "bias": np.zeros(len(languages), np.float32)})
    if len(languages) < 2:
        return model
    pools = [np.frombuffer(b"\n".join(t.encode("utf-8", "surrogatepass") for t, y in zip(texts, labels, strict=True) if y == language).ljust(TRAINED + 1), np.uint8)
             for language in languages]
    groups = [model.forward.weights, model.backward.weights, model.output]
    means = [{k: [np.zeros_like(v), np.zeros_like(v)] for k, v in g.items()} for g in groups]
    for step in range(1, STEPS + 1):
        label = random.integers(0, len(languages), BATCH)
        data = np.stack([pools[y][(at := random.integers(0, len(pools[y]) - TRAINED)):at + TRAINED] for y in label], axis=1)
        kept: tuple[list, list] = ([], [])
        ahead, back = model.forward.states(data, kept[0]), model.backward.states(data[::-1], kept[1])[::-1]
        out = model.output
        raw = ahead @ out["forward"] + back @ out["backward"] + out["bias"]
        wrong = np.exp(raw - raw.max(axis=2, keepdims=True))
        wrong /= wrong.sum(axis=2, keepdims=True)
        wrong[:, np.arange(BATCH), label] -= 1
        wrong /= data.size
        slopes = [model.forward.slopes(data, kept[0], wrong @ out["forward"].T),
                  model.backward.slopes(data[::-1], kept[1], (wrong @ out["backward"].T)[::-1]),
                  {"forward": np.einsum("sbu,sbl->ul", ahead, wrong), "backward": np.einsum("sbu,sbl->ul", back, wrong), "bias": wrong.sum(axis=(0, 1))}]
        rate = 0.03 * (1 - step / (STEPS + 1))
        for group, mean, slope in zip(groups, means, slopes, strict=True):
            for name, value in group.items():
                first, second = mean[name]
                first += 0.1 * (slope[name] - first)
                second += 0.01 * (slope[name] ** 2 - second)
                value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def train_on(docs: DataFrame) -> LanguageModel:
    """Train on a bounded sample of the ``docs`` that name their ``lang`` and are not held out."""
    sample = labelled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), SAMPLE)
    return train(sample["text"].tolist(), sample["label"].tolist())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_sure`` for each whole text.

    ``lang_sure`` tells how surely the positions are recognised, each in whatever language it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = shared.value.predict(part.column(part.schema.get_field_index("text")).to_pylist())
                added = [pa.array([f[0] for f in found], pa.string()), *(pa.array([f[n] for f in found], pa.float64()) for n in (1, 2))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "lang_pred", "lang_score", "lang_sure"])

    plain = docs.drop("lang_pred", "lang_score", "lang_sure").withColumn("text", F.col("text").cast("string"))
    added = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()), StructField("lang_sure", DoubleType())]
    return plain.mapInArrow(predict, StructType([*plain.schema, *added]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = predict_languages(docs.select("doc_id", "text"), train_on(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
