"""Personal data in texts: fixed patterns plus a character tagger that finds more of the same kinds.

The tagger is a bidirectional LSTM over characters with a CRF on top, trained in
numpy on windows around spans that the patterns label, some of them rewritten the
way people write numbers and addresses by hand.  Texts are read in overlapping
windows; a character's tag comes from the window in which it lies most central,
so a span that crosses windows is found once.  A span must hold a digit, an @ or an
at-sign written by hand before a domain, as in "name (at) host.org", so windows
without any are never run; no span can come from them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window and between the starts of two windows.
WINDOW, STEP = 96, 48
#: Windows that are learned from at most.
LEARN_WINDOWS = 1200
#: Windows that are tagged at once.
BATCH = 512
#: Shortest span that the tagger may add.
MIN_SPAN = 7

_TRIGGER = re.compile(r"[0-9@]")
#: An at-sign written by hand between a name and a domain; Arrow's expressions read it too.
_AT = r"[A-Za-z0-9](?:\s*[(\[{]\s*[Aa][Tt]\s*[)\]}]\s*|\s+[Aa][Tt]\s+)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2}"
_AT_BY_HAND = re.compile(_AT, re.ASCII)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_MIXED = re.compile(r"(?<![A-Za-z0-9])(?:[0-9]+[A-Za-z]|[A-Za-z]+[0-9])[A-Za-z0-9]*")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind number, start and end of everything that the patterns accept, by kind and then start."""
    out: list[Span] = []
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                out.append((0, start, domain.end()))
                done = domain.end()
        at = text.find("@", max(done, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def _codes(text: str) -> np.ndarray:
    """Character numbers; all that is not ASCII counts as one letter."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class TaggerModel:
    """Weights of the two LSTM directions, the tag layer and the CRF transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int, seed: int) -> TaggerModel:
        rng = np.random.default_rng(seed)
        w = {}
        for d in "fb":
            w[f"in_{d}"] = rng.normal(0, 0.3, (130, 4 * hidden))
            w[f"in_{d}"][:, hidden:2 * hidden] += 1
            w[f"rec_{d}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        tags = len(KINDS) + 1
        w["out"] = rng.normal(0, 0.3, (2 * hidden, tags))
        w["bias"] = np.zeros(tags)
        w["move"] = np.eye(tags)
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _direction(self, codes: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """Hidden states [time, window, unit] of one direction, and what its gradient needs."""
        table, rec = self.weights[f"in_{d}"], self.weights[f"rec_{d}"]
        n, size = len(rec), codes.shape[1]
        h = c = np.zeros((codes.shape[0], n), dtype=np.float32)
        out, kept = np.empty((size, codes.shape[0], n), dtype=np.float32), []
        for t in range(size) if d == "f" else range(size - 1, -1, -1):
            z = table[codes[:, t]] + h @ rec
            i, f, o, g = _sigmoid(z[:, :n]), _sigmoid(z[:, n:2 * n]), _sigmoid(z[:, 2 * n:3 * n]), np.tanh(z[:, 3 * n:])
            new = f * c + i * g
            squashed = np.tanh(new)
            kept.append((t, h, c, i, f, o, g, squashed))
            h, c = o * squashed, new
            out[t] = h
        return out, kept

    def _back(self, codes: np.ndarray, d: str, kept: list, grad: np.ndarray, into: dict) -> None:
        rec = self.weights[f"rec_{d}"]
        table = np.zeros_like(self.weights[f"in_{d}"])
        total = np.zeros_like(rec)
        dh = dc = np.zeros_like(kept[0][1])
        for t, h, c, i, f, o, g, squashed in reversed(kept):
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                                 dc * i * (1 - g ** 2)], axis=1)
            total += h.T @ dz
            np.add.at(table, codes[:, t], dz)
            dh, dc = dz @ rec.T, dc * f
        into[f"in_{d}"], into[f"rec_{d}"] = table, total

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log-likelihood of the tags under the CRF, per window, and its gradient."""
        forth, kept_f = self._direction(codes, "f")
        back, kept_b = self._direction(codes, "b")
        both = np.concatenate([forth, back], axis=2)
        unary = both @ self.weights["out"] + self.weights["bias"]
        move = self.weights["move"]
        size, n, k = unary.shape
        alpha, beta = np.empty_like(unary), np.zeros_like(unary)
        alpha[0] = unary[0]
        for t in range(1, size):
            x = alpha[t - 1][:, :, None] + move
            top = x.max(axis=1)
            alpha[t] = top + np.log(np.exp(x - top[:, None]).sum(axis=1)) + unary[t]
        for t in range(size - 2, -1, -1):
            x = move + (unary[t + 1] + beta[t + 1])[:, None, :]
            top = x.max(axis=2)
            beta[t] = top + np.log(np.exp(x - top[:, :, None]).sum(axis=2))
        top = alpha[-1].max(axis=1)
        z = top + np.log(np.exp(alpha[-1] - top[:, None]).sum(axis=1))
        du = np.exp(alpha + beta - z[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (unary[1:] + beta[1:])[:, :, None, :] - z[:, None, None])
        dm = pairs.sum(axis=(0, 1))
        gold = tags.T
        w, t = np.meshgrid(np.arange(n), np.arange(size))
        loss = z.sum() - unary[t, w, gold].sum() - move[gold[:-1], gold[1:]].sum()
        du[t, w, gold] -= 1
        np.add.at(dm, (gold[:-1], gold[1:]), -1)
        grads = {"move": dm, "out": np.tensordot(both, du, ([0, 1], [0, 1])), "bias": du.sum(axis=(0, 1))}
        dboth = du @ self.weights["out"].T
        hidden = forth.shape[2]
        self._back(codes, "f", kept_f, dboth[:, :, :hidden], grads)
        self._back(codes, "b", kept_b, dboth[:, :, hidden:], grads)
        return float(loss / n), {name: g / n for name, g in grads.items()}

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Best tags of each window [window, time] by the Viterbi recursion."""
        both = np.concatenate([self._direction(codes, "f")[0], self._direction(codes, "b")[0]], axis=2)
        unary = both @ self.weights["out"] + self.weights["bias"]
        best, came = unary[0], []
        for u in unary[1:]:
            x = best[:, :, None] + self.weights["move"]
            came.append(x.argmax(axis=1))
            best = x.max(axis=1) + u
        tags = np.empty((len(unary), codes.shape[0]), dtype=np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(came) - 1, -1, -1):
            tags[t] = came[t][np.arange(codes.shape[0]), tags[t + 1]]
        return tags.T

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Tag of each character of each text, from the window in which it lies most central."""
        padded, tags, central, jobs = [], [], [], []
        for i, text in enumerate(texts):
            codes = _codes(text)
            by_hand = np.array([m.start() for m in _AT_BY_HAND.finditer(text)], dtype=np.int64)
            signs = np.append(np.flatnonzero((codes >= 48) & (codes <= 57) | (codes == 64)), by_hand)
            # A sign's own window and those half over it see all of a span of up to half a window around it.
            cells = np.unique((signs // STEP)[:, None] + np.arange(-2, 2))
            cells = cells[(cells >= -1) & (cells * STEP < len(codes))]
            jobs.append(np.stack([np.full(len(cells), i), cells], axis=1))
            padded.append(np.concatenate([np.full(STEP, 129), codes, np.full(2 * WINDOW, 129)]))
            tags.append(np.zeros(len(codes) + WINDOW, dtype=np.int64))
            central.append(np.full(len(codes) + WINDOW, -1, dtype=np.int64))
        weight = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
        jobs = np.concatenate(jobs) if jobs else np.zeros((0, 2), dtype=np.int64)
        for part in range(0, len(jobs), BATCH):
            own = jobs[part:part + BATCH]
            codes = np.stack([padded[i][(c + 1) * STEP:(c + 1) * STEP + WINDOW] for i, c in own])
            for (i, c), tag in zip(own, self.decode(codes)):
                place = c * STEP + np.arange(WINDOW)
                better = np.flatnonzero((place >= 0) & (weight > central[i][place]))
                central[i][place[better]], tags[i][place[better]] = weight[better], tag[better]
        return [t[:len(text)] for t, text in zip(tags, texts)]

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Kind number, start and end of all runs of one tag that can be personal data, for each text."""
        out = []
        for text, tags in zip(texts, self.tag(texts)):
            found: list[Span] = []
            edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
            codes = _codes(text) if len(edges) else np.zeros(0, dtype=np.int64)
            digits = np.diff((codes >= 48) & (codes <= 57), prepend=False, append=False).nonzero()[0]
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                kind = int(tags[a]) - 1
                if kind < 0:
                    continue
                while a < b and not (text[a].isalnum() or text[a] in "+("):
                    a += 1
                while b > a and not text[b - 1].isalnum():
                    b -= 1
                # A run of digits belongs to a span as a whole.
                i, j = np.searchsorted(digits, a, "right"), np.searchsorted(digits, b)
                a, b = int(digits[i - 1]) if i % 2 else a, int(digits[j]) if j % 2 else b
                signed = _TRIGGER.search(text, a, b) or KINDS[kind] == "email" and _AT_BY_HAND.search(text, a, b)
                if b - a >= MIN_SPAN and signed and (not found or found[-1][2] <= a):
                    found.append((kind, a, b))
            out.append(found)
        return out


def _by_hand(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """A window's text with its spans written as people do: blanks, no plus sign, another separator."""
    out, done, new = [], 0, []
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < done:
            continue
        own = text[a:b]
        way = rng.integers(3)
        if kind == 0:
            own = (own.replace("@", " @ "), own.replace("@", "(at)"), own.replace("@", " at "))[way]
        elif kind == 2:
            own = (re.sub(r"(\d{4})(?=\d)", r"\1 ", own), re.sub(r"(\d{4})(?=\d)", r"\1.", own), own[:-1] + str(way))[way]
        elif kind == 3:
            own = (own.lstrip("+"), "00" + own[1:], own.replace(" ", "/").lstrip("+"))[way]
        out += [text[done:a], own]
        start = sum(map(len, out)) - len(own)
        new.append((kind, start, start + len(own)))
        done = b
    return "".join(out) + text[done:], new


def _label_windows(docs: DataFrame) -> DataFrame:
    """A window of text around each span that the patterns find, and its spans.

    Words that mix letters and digits, like keys and hashes, give windows without spans.
    """
    def around(text: str, spans: list[Span], a: int, b: int) -> tuple[str, str]:
        low = max(0, a - (31 * a + 17 * b + len(text)) % max(1, WINDOW - (b - a)))
        inside = [(k, max(0, x - low), min(WINDOW, y - low)) for k, x, y in spans if x < low + WINDOW and y > low]
        return text[low:low + WINDOW], ",".join(f"{k}:{x}:{y}" for k, x, y in inside)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            found = []
            for text in column.filter(pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)).to_pylist():
                spans = pattern_spans(text)
                places = [(a, b) for _, a, b in spans]
                taken = sorted(places)
                for m in _MIXED.finditer(text):
                    if not any(a < m.end() and m.start() < b for a, b in taken):
                        places.append(m.span())
                found += [around(text, spans, a, b) for a, b in places]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*found)],
                                                 names=["window", "spans"])

    return docs.mapInArrow(rows, "window string, spans string")


def train(docs: DataFrame, text: str = "text", windows: int = LEARN_WINDOWS, hidden: int = 16, steps: int = 260,
          batch: int = 32, rate: float = 0.02, seed: int = 3) -> TaggerModel | None:
    """Learn from at most ``windows`` windows around labelled spans, chosen by hash; None if there are none."""
    labelled = _label_windows(docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")))
    rows = labelled.distinct().orderBy(F.xxhash64("window", "spans"), "window").limit(windows).collect()
    if not rows:
        return None
    rng = np.random.default_rng(seed)
    codes = np.full((2 * len(rows), WINDOW), 129, dtype=np.int64)
    tags = np.zeros_like(codes)
    for i, (window, listed) in enumerate(rows):
        spans = [tuple(map(int, s.split(":"))) for s in listed.split(",") if s]
        for j, (t, own) in enumerate(((window, spans), _by_hand(window, spans, rng))):
            c = _codes(t)[:WINDOW]
            codes[2 * i + j, :len(c)] = c
            for k, a, b in own:
                tags[2 * i + j, a:min(b, WINDOW)] = k + 1
    model = TaggerModel.new(hidden, seed)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        own = rng.integers(0, len(codes), batch)
        _, grads = model.gradient(codes[own], tags[own])
        size = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model.weights[k] -= (size * (first[k] / (1 - 0.9 ** step))
                                 / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def find_spans(texts: list[str], model: TaggerModel | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and all spans: the tagger's join where they don't overlap those."""
    out = []
    for text, extra in zip(texts, model.spans(texts) if model else [[]] * len(texts)):
        base = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in base)
        starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        free = [s for s in extra if not (i := bisect_left(starts, s[2])) or reach[i - 1] <= s[1]]
        out.append((base, sorted(base + free)))
    return out


def _in_parts(column: pa.Array, model: TaggerModel | None) -> Iterator[tuple[list[int], list[str], list]]:
    """Rows, texts and spans of those texts that hold a digit or an at-sign of any form, a few at a time."""
    signs = pc.fill_null(pc.match_substring_regex(column, f"[0-9@]|{_AT}"), False).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(signs)
    for part in range(0, len(rows), 256):
        own = rows[part:part + 256]
        texts = column.take(pa.array(own)).to_pylist()
        yield own.tolist(), texts, find_spans(texts, model)


def _digest(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, model: TaggerModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and places of personal data in every whole text; one row per row of ``docs``.

    Places are kind:start:end in characters, the end not included.  A null or empty
    text has none.  Other columns are not read; an empty table gives no rows.
    """
    narrow = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            counts = np.zeros((len(KINDS), n), dtype=np.int64)
            hashes, listed = [hashlib.sha256(b"").hexdigest()] * n, [""] * n
            for own, _, found in _in_parts(batch.column(1), shared.value):
                for i, (base, spans) in zip(own, found):
                    for k, _, _ in base:
                        counts[k, i] += 1
                    hashes[i], listed[i] = hashlib.sha256(_digest(base).encode()).hexdigest(), _digest(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(hashes, pa.string()), pa.array(listed, pa.string())],
                names=names)

    return narrow.mapInArrow(rows, f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS)
                             + ", base_sha256 string, spans string")


def redact(docs: DataFrame, model: TaggerModel | None, text: str = "text") -> DataFrame:
    """``docs`` with all columns, each span in its texts replaced by its kind in angle brackets."""
    column = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(value: str, spans: list[Span]) -> str:
        out, done = [], 0
        for kind, a, b in sorted(spans, key=lambda s: s[1:]):
            if a >= done:
                out += [value[done:a], f"<{KINDS[kind]}>"]
            done = max(done, b)
        return "".join(out) + value[done:]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(column)
            mask, new = np.zeros(len(old), dtype=bool), []
            for own, texts, found in _in_parts(old, shared.value):
                mask[own] = True
                new += [clean(t, spans) for t, (_, spans) in zip(texts, found)]
            yield batch.set_column(column, text, pc.replace_with_mask(old, pa.array(mask), pa.array(new, old.type)))

    return docs.mapInArrow(rows, docs.schema)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_table(spark, base_dir, "documents")
    return find_personal_data(docs, train(docs))
