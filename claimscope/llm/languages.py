"""Language of each text, by a recurrent network over its bytes.

Texts are cut into passages of PASSAGE bytes. A bidirectional gated recurrent network reads every
passage and gives each byte a probability for each language; a document's probability is the mean
over all its bytes. The network is trained in numpy by backpropagation through time on one passage
from each document of a bounded sample, SAMPLE_DOCS for each of LANGUAGES languages, so frequent
languages don't crowd out rare ones.

A text that is null or has no letter gets the language ``und`` and the score 0, and so do all texts
if there is nothing to learn from. Equal texts get equal answers. Existing columns ``lang_pred`` and
``score`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from claimscope.llm.blocks import text_blocks
from claimscope.llm.tasks import map_batches

UNKNOWN = "und"
PASSAGE = 192  # bytes that the network reads in one go
LANES = 2048  # passages read side by side
SAMPLE_DOCS = 1000  # documents of each language that are learned from, at most
LANGUAGES = 1000  # languages that are learned, the most frequent ones
SAMPLE_CHARS = 100  # length of the passage taken from each of them
UNITS = 8


class ByteReader:
    """A bidirectional gated recurrent network from bytes to a label for each byte.

    For each way, ``in`` holds what every byte value adds to the gates (update, reset) and to the new
    state, ``gates`` and ``new`` what the state adds, and ``out`` what the state says for each label.
    """

    def __init__(self, labels: list[str], weights: dict[str, np.ndarray]):
        self.labels, self.weights = labels, weights

    @classmethod
    def fresh(cls, labels: list[str], rng: np.random.Generator, units: int = UNITS) -> ByteReader:
        weights = {"bias": np.zeros(len(labels))}
        for way in ("on", "back"):
            weights |= {f"{way}_in": rng.normal(0, 0.3, (256, 3 * units)),
                        f"{way}_gates": rng.normal(0, units**-0.5, (units, 2 * units)),
                        f"{way}_new": rng.normal(0, units**-0.5, (units, units)),
                        f"{way}_out": rng.normal(0, 0.1, (units, len(labels)))}
            weights[f"{way}_in"][:, :units] += 1  # keep most of the state at first
        return cls(labels, {k: v.astype(np.float32) for k, v in weights.items()})

    def probabilities(self, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean probability of each label over the bytes of each text; texts without bytes get 0."""
        sizes = np.diff(starts)
        parts = -(-sizes // PASSAGE)
        text = np.repeat(np.arange(len(sizes)), parts)
        first = starts[text] + PASSAGE * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        length = np.minimum(PASSAGE, starts[text + 1] - first)
        order = np.argsort(-length, kind="stable")
        total = np.zeros((len(sizes), len(self.labels)))
        for a in range(0, len(order), LANES):
            some = order[a:a + LANES]
            np.add.at(total, text[some], self._read(flat, first[some], length[some]))
        return total / np.maximum(sizes, 1)[:, None]

    def _read(self, flat: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Sum of the probabilities over each passage; the longest passages come first."""
        steps = int(length[0])
        there = [int(n) for n in len(length) - np.searchsorted(length[::-1], np.arange(steps), "right")]
        scores = np.empty((steps, len(self.labels), len(length)), np.float32)
        for t, said in self._states("on", flat, first, there):
            np.add(said, self.weights["bias"][:, None], out=scores[t, :, :there[t]])
        total = np.zeros((len(self.labels), len(length)), np.float32)
        for t, said in self._states("back", flat, first, there):
            said += scores[t, :, :there[t]]
            said -= said.max(0)
            np.exp(said, out=said)
            said /= said.sum(0)
            total[:, :there[t]] += said
        return total.T

    def _states(self, way: str, flat: np.ndarray, first: np.ndarray, there: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Run one way over all passages; gives each step and what the states there say (labels, passages)."""
        units = len(self.weights[f"{way}_new"])
        # A logistic gate is (1 + tanh(x / 2)) / 2; the halves inside are put into the weights here.
        given_update, given_reset, given_new = (np.ascontiguousarray(w) for w in np.split(self.weights[f"{way}_in"], 3, 1))
        own_update, own_reset = (np.ascontiguousarray(w / 2) for w in np.split(self.weights[f"{way}_gates"], 2, 1))
        given_update, given_reset, own_new = given_update / 2, given_reset / 2, self.weights[f"{way}_new"] / 2
        out = np.ascontiguousarray(self.weights[f"{way}_out"].T)
        state = np.zeros((len(first), units), np.float32)
        for t in range(len(there)) if way == "on" else reversed(range(len(there))):
            h, byte = state[:there[t]], flat[first[:there[t]] + t]
            new = h @ own_reset
            new += given_reset.take(byte, 0)
            np.tanh(new, out=new)
            new += 1
            new *= h @ own_new
            new += given_new.take(byte, 0)
            np.tanh(new, out=new)
            update = h @ own_update
            update += given_update.take(byte, 0)
            np.tanh(update, out=update)
            update += 1
            update *= 0.5
            h -= new
            h *= update
            h += new
            yield t, out @ h.T

    def gradient(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over all bytes of the passages in ``x`` (steps, passages)."""
        w, units = self.weights, len(self.weights["on_new"])
        runs, grads = {}, {}
        logits = np.broadcast_to(w["bias"], (*x.shape, len(self.labels))).copy()
        for way in ("on", "back"):
            h, run = np.zeros((x.shape[1], units), np.float32), []
            for t in range(len(x)) if way == "on" else reversed(range(len(x))):
                given = w[f"{way}_in"][x[t]]
                gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, :2 * units] + h @ w[f"{way}_gates"]))
                update, reset = gates[:, :units], gates[:, units:]
                own = h @ w[f"{way}_new"]
                new = np.tanh(given[:, 2 * units:] + reset * own)
                after = there[t][:, None] * (new + update * (h - new))  # state stays 0 where no byte is
                run.append((t, h, update, reset, own, new, after))
                h = after
                logits[t] += h @ w[f"{way}_out"]
            runs[way] = run
        miss = np.exp(logits - logits.max(2, keepdims=True))
        miss /= miss.sum(2, keepdims=True)
        miss[:, np.arange(x.shape[1]), label] -= 1
        miss *= (there / there.sum())[:, :, None]
        grads["bias"] = miss.sum((0, 1))
        byte = np.eye(256, dtype=np.float32)[x.ravel()]
        for way, run in runs.items():
            to_gates, to_new, to_out = (np.zeros_like(w[f"{way}_{k}"]) for k in ("gates", "new", "out"))
            given = np.zeros((*x.shape, 3 * units), np.float32)
            down = np.zeros((x.shape[1], units), np.float32)
            for t, h, update, reset, own, new, after in reversed(run):
                to_out += after.T @ miss[t]
                down = there[t][:, None] * (down + miss[t] @ w[f"{way}_out"].T)
                fresh = down * (1 - update) * (1 - new * new)
                gates = np.concatenate([down * (h - new) * update * (1 - update), fresh * own * reset * (1 - reset)], 1)
                to_gates += h.T @ gates
                to_new += h.T @ (fresh * reset)
                given[t] = np.concatenate([gates, fresh], 1)
                down = down * update + gates @ w[f"{way}_gates"].T + (fresh * reset) @ w[f"{way}_new"].T
            grads |= {f"{way}_gates": to_gates, f"{way}_new": to_new, f"{way}_out": to_out,
                      f"{way}_in": byte.T @ given.reshape(-1, 3 * units)}
        return grads


def train(passages: list[tuple[str, str]], steps: int = 250, batch: int = 128, rate: float = 0.02, seed: int = 3) -> ByteReader | None:
    """Fit a network on (text, label) pairs; None without any text."""
    cases = [(np.frombuffer(text.encode(), np.uint8)[:PASSAGE], label) for text, label in passages if text]
    if not cases:
        return None
    labels, rng = sorted({label for _, label in cases}), np.random.default_rng(seed)
    code = {label: i for i, label in enumerate(labels)}
    model = ByteReader.fresh(labels, rng)
    mean, spread = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = [cases[i] for i in rng.integers(len(cases), size=batch)]
        size = rng.integers(8, 80)  # short passages too, as texts can be a word or two
        x, there = np.zeros((size, batch), np.uint8), np.zeros((size, batch), np.float32)
        for i, (text, _) in enumerate(some):
            text = text[rng.integers(max(1, len(text) - size + 1)):][:size]
            x[:len(text), i], there[:len(text), i] = text, 1
        for k, g in model.gradient(x, there, np.array([code[label] for _, label in some])).items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            move = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
            model.weights[k] = (model.weights[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return model


def sample_passages(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """(text, lang) of one passage from each of up to ``docs`` documents of each language.

    Documents and passages are chosen by a hash of ``doc_id``, so every run learns from the same ones.
    """
    chosen = F.xxhash64("doc_id")
    labelled = labelled.where("lang is not null")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    # About four times the wanted documents go on to be ranked, so a frequent language moves few rows.
    labelled = labelled.join(F.broadcast(counts), "lang").where(F.pmod(chosen, "n") < 4 * docs)
    start = 1 + F.pmod(chosen, F.greatest(F.lit(1), F.length("text") - chars))
    ranked = (labelled.where(F.col("text").rlike(r"\p{L}"))
              .select("lang", "doc_id", chosen.alias("chosen"), F.substring("text", start.cast("int"), F.lit(chars)).alias("text"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("chosen", "doc_id", "text"))))
    rows = ranked.where(F.col("rank") <= docs).select("text", "lang", "rank").collect()
    return [(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["lang"], r["rank"]))]


def identify(docs: DataFrame, model: ByteReader | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, judged from all of ``text``."""
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    known = docs.sparkSession.sparkContext.broadcast((model.labels, model.weights))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ByteReader(*known.value)
        names = np.array(reader.labels, object)
        for block, flat, starts in text_blocks(batches):
            found = reader.probabilities(flat, starts)
            lettered = np.array(block.columns[-1])
            best = np.where(lettered, names[found.argmax(1)], UNKNOWN)
            score = np.where(lettered, np.minimum(found.max(1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                             names=[*block.schema.names[:-1], "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    # The last column, whose name is free, first tells whether the text has a letter.
    return map_batches(docs.withColumn("score", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))), read, schema)
