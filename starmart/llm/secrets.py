"""Secrets in documents: fixed patterns, and a linear-chain conditional random field for the rest.

The field tags each word as the begin or inside of a secret or as outside, from the shapes of the
word and its two neighbours and from what kind of file the text looks like.  It learns from the
fixed patterns' matches in a bounded sample, and so also finds keys of similar shape and setting
that no pattern names.  Viterbi decoding runs only over texts in which a bound on the scores leaves
room for any secret; in the others, tagging every word as outside is the best path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import FILTERED_BYTES, free_memory, id_and_text, slices, words_of

# Kinds of the fixed patterns in their order, the pattern, and the group and length that count.
KINDS = (
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
# Matches every text that has such a secret, and few others.
HINT = (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]"
        r"|AKIA[A-Z0-9]{12}|[0-9a-f]{32}")
LEARNED = "learned"

OUTSIDE, BEGIN, INSIDE = range(3)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = "\"'`.,;:!?()[]{}<>"
FEATURES = 16384
FILE_KINDS = 4
# Words of a training sequence, and sequences taken from texts with secrets and from any texts.
WINDOW = 40
MAX_SECRET_WINDOWS, MAX_PLAIN_WINDOWS, MAX_PLAIN_TEXTS = 768, 1536, 256
STEPS = 60

CLASSES = {c: "A" if chr(c).isupper() else "a" if chr(c).isalpha() else "0"
           for c in range(0x250) if chr(c).isalnum()}
RUNS = re.compile(r"(.)\1+")
NAME = re.compile("password|passwd|secret|token|api_?key")
KEY = re.compile(r"[\"']?([A-Za-z_]{2,12})[\"']?(?:[:=]|$)")


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the fixed patterns, by start, then kind."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                  if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def setting_name(word: str) -> str:
    """Lower-case name of a setting, as in ``token`` or ``"api_key":``, or ''."""
    name = KEY.match(word)
    return name[1].lower() if name else ""


def word_features(word: str, names: frozenset[str]) -> tuple[int, int, int]:
    """Shape, make-up and, if it is one of ``names``, setting's name of a word, as hashed numbers."""
    word = word.rstrip(",.")
    if word.isalpha():
        shape, makeup = "Aa" if word[0].isupper() else "a", f"{min(len(word), 12) // 4}"
    else:
        signs = word.translate(CLASSES)
        runs = RUNS.sub(r"\1", signs)
        shape = runs if len(runs) <= 6 else runs[:3] + "~" + runs[-1]
        # Coarse, so that keys of another alphabet or length than those learned from are alike.
        makeup = f"{min(len(word), 24) // 8} {min(signs.count('0'), 4) // 2} {min(len(runs), 12) // 4}"
    name = setting_name(word)
    return tuple(xxhash.xxh32_intdigest(f"{i}{v}") % FEATURES
                 for i, v in enumerate((shape, makeup, name if name in names else "")))


def all_features(words: pa.Array, names: frozenset[str]) -> np.ndarray:
    """``word_features`` of distinct words, -1 for an empty one.

    Most words have letters only.  These differ just in case and length, so a few of them stand for
    all the others.
    """
    trimmed = pc.utf8_rtrim(words, characters=",.")
    letters = pc.and_(pc.match_substring_regex(trimmed, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"), pc.invert(
        pc.is_in(pc.utf8_lower(trimmed), value_set=pa.array(sorted(names), pa.string()))))
    plain = letters.to_numpy(zero_copy_only=False)
    capital = pc.match_substring_regex(trimmed, "^[A-ZÀ-ÖØ-Þ]").to_numpy(zero_copy_only=False)
    length = np.minimum(pc.utf8_length(trimmed).to_numpy(zero_copy_only=False), 24)
    stand_ins = np.array([[word_features(first + "a" * (max(n, 1) - 1), frozenset())
                           for n in range(25)] for first in "aA"])
    out = stand_ins[capital.astype(int), length]
    others = np.flatnonzero(~plain)
    rest = [word_features(w, names) if w else (-1, -1, -1)
            for w in words.take(pa.array(others)).to_pylist()]
    out[others] = np.array(rest, np.int64).reshape(-1, 3)
    return out


def file_kind(text: str) -> int:
    """0 to 3: whether the text assigns values, and whether it has code's brackets."""
    return ("=" in text) + 2 * ("{" in text or "};" in text)


@dataclass
class SecretField:
    """Weights by place (word, the one before, the one after), feature and tag; of tag pairs; and of
    the file's kind.  ``names`` are the settings that secrets belonged to."""

    words: np.ndarray
    steps: np.ndarray
    files: np.ndarray
    names: frozenset[str] = frozenset()

    def emissions(self, features: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Scores of the tags for sequences x words x 3 features; feature -1 lies past an end."""
        out = np.repeat(self.files[kinds][:, None], features.shape[1], axis=1)
        score = np.where(features[..., None] >= 0, self.words[:, features], 0).sum(axis=3)
        out += score[0]
        out[:, 1:] += score[1][:, :-1]
        out[:, :-1] += score[2][:, 1:]
        return out

    def tags(self, features: np.ndarray, kind: int) -> list[int]:
        """Best tags of one sequence, by Viterbi."""
        scores = self.emissions(features[None], np.array([kind]))[0].tolist()
        steps = self.steps.T.tolist()
        best = [scores[0][t] + steps[t][OUTSIDE] for t in range(3)]
        back = []
        for row in scores[1:]:
            ranked = [max((best[s] + steps[t][s], -s) for s in range(3)) for t in range(3)]
            back.append([-s for _, s in ranked])
            best = [row[t] + ranked[t][0] for t in range(3)]
        tag = max(range(3), key=lambda t: (best[t], -t))
        path = [tag]
        for pointers in reversed(back):
            path.append(tag := pointers[tag])
        return path[::-1]

    def room(self) -> float:
        """Most that a word tagged as secret can gain from the steps to and from it."""
        return 2 * max(0.0, float(self.steps.max() - self.steps[OUTSIDE, OUTSIDE]))


def fit_field(features: np.ndarray, tags: np.ndarray, kinds: np.ndarray) -> SecretField:
    """Maximise the likelihood of ``tags`` (-1 past the end), with a small penalty on weights."""
    field = SecretField(np.zeros((3, FEATURES, 3)), np.zeros((3, 3)), np.zeros((FILE_KINDS, 3)))
    # An inside can't follow an outside.
    barred = np.zeros((3, 3))
    barred[OUTSIDE, INSIDE] = -1e4
    field.steps += barred
    count, length = tags.shape
    real = tags >= 0
    target = np.eye(3)[np.maximum(tags, 0)] * real[..., None]
    before = np.concatenate([np.tile(np.eye(3)[OUTSIDE], (count, 1, 1)), target[:, :-1]], axis=1)
    want_steps = np.einsum("nts,ntu->su", before, target)
    weights = [field.words, field.steps, field.files]
    speed = [np.full_like(w, 1e-3) for w in weights]
    at, held = np.maximum(features, 0), features >= 0
    for _ in range(STEPS):
        scores = field.emissions(features, kinds)
        alpha = np.zeros((count, length, 3))
        beta = np.zeros((count, length, 3))
        alpha[:, 0] = scores[:, 0] + field.steps[OUTSIDE]
        for t in range(1, length):
            step = _log_sum(alpha[:, t - 1, :, None] + field.steps, 1) + scores[:, t]
            alpha[:, t] = np.where(real[:, t, None], step, alpha[:, t - 1])
        total = _log_sum(alpha[:, -1], 1)
        steps = np.zeros((3, 3))
        for t in range(length - 1, 0, -1):
            onward = (scores[:, t] + beta[:, t])[:, None, :] + field.steps
            share = np.exp(alpha[:, t - 1, :, None] + onward - total[:, None, None])
            steps += (share * real[:, t, None, None]).sum(axis=0)
            beta[:, t - 1] = np.where(real[:, t, None], _log_sum(onward, 2), 0)
        share = np.exp(alpha + beta - total[:, None, None]) * real[..., None]
        steps[OUTSIDE] += share[:, 0].sum(axis=0)
        error = target - share
        words = np.zeros_like(field.words)
        for place, moved in enumerate((error, np.pad(error[:, 1:], ((0, 0), (0, 1), (0, 0))),
                                       np.pad(error[:, :-1], ((0, 0), (1, 0), (0, 0))))):
            for tag in range(3):
                each = np.repeat(moved[..., tag, None], 3, axis=2)[held]
                words[place, :, tag] = np.bincount(at[held], each, FEATURES)
        files = np.stack([error[kinds == k].sum(axis=(0, 1)) for k in range(FILE_KINDS)])
        for weight, gradient, seen in zip(weights, (words, want_steps - steps, files), speed):
            gradient = gradient - 0.02 * np.where(weight > -1e3, weight, 0)
            seen += gradient ** 2
            weight += 0.5 * gradient / np.sqrt(seen)
        field.steps[OUTSIDE, INSIDE] = barred[OUTSIDE, INSIDE]
    return field


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _training_rows(text: str, only_secrets: bool) -> Iterator[tuple[list[str], list[int], int]]:
    """Sequences of words with their tags and the file's kind: around secrets, or all of a text."""
    words = [(m.start(), m.end(), m[0]) for m in WORD.finditer(text)]
    tags, end_of_last = [OUTSIDE] * len(words), 0
    starts = np.array([w[0] for w in words])
    centres = []
    # The value is the secret, not the name of its setting, which may be any other.
    for start, end in sorted((m.start(group), m.end()) for _, pattern, group, least in KINDS
                             for m in pattern.finditer(text) if len(m[group]) >= least):
        if start < end_of_last:
            continue
        first = max(0, int(np.searchsorted(starts, start, side="right")) - 1)
        last = int(np.searchsorted(starts, end, side="left"))
        tags[first:last] = [BEGIN] + [INSIDE] * (last - first - 1)
        end_of_last = end
        centres.append(first)
    kind = file_kind(text)
    for at in ([max(0, c - WINDOW // 2) for c in centres] if only_secrets
               else range(0, len(words), WINDOW)):
        yield [w[2] for w in words[at:at + WINDOW]], tags[at:at + WINDOW], kind


def learn_secrets(docs: DataFrame) -> SecretField | None:
    """Fit the field on sequences chosen by a hash of their text; None if no text has a secret."""
    columns = "key long, words array<string>, tags array<int>, kind int"

    def run(only_secrets: bool):
        def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    texts = part.column("text")
                    if only_secrets:
                        texts = texts.filter(pc.match_substring_regex(texts, HINT))
                    rows = [r for text in texts.to_pylist() for r in _training_rows(text, only_secrets)]
                    keys = [xxhash.xxh64_intdigest(" ".join(r[0])) >> 1 for r in rows]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys, pa.int64()), pa.array([r[0] for r in rows], pa.list_(pa.string())),
                        pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                        pa.array([r[2] for r in rows], pa.int32())], ["key", "words", "tags", "kind"])
        return sequences

    texts = id_and_text(docs)
    # Copies of a text would take the place of other kinds of secret.
    secret = (texts.mapInArrow(run(True), columns).dropDuplicates(["key"])
              .orderBy("key").limit(MAX_SECRET_WINDOWS).collect())
    if not secret:
        return None
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_PLAIN_TEXTS)
    plain = (texts.join(F.broadcast(chosen.distinct()), "doc_id").mapInArrow(run(False), columns)
             .orderBy("key").limit(MAX_PLAIN_WINDOWS).collect())
    rows = sorted([*secret, *plain], key=lambda r: r.key)
    names = frozenset(name for row in secret for name in map(setting_name, row.words) if NAME.search(name))
    features = np.full((len(rows), WINDOW, 3), -1)
    tags = np.full((len(rows), WINDOW), -1)
    for i, row in enumerate(rows):
        if row.words:
            # Half of the sequences hide the names, so that secrets are also known without them.
            shown = names if row.key % 2 else frozenset()
            features[i, :len(row.words)] = [word_features(w, shown) for w in row.words]
            tags[i, :len(row.tags)] = row.tags
    field = fit_field(features, tags, np.array([r.kind for r in rows]))
    field.names = names
    return field


def learned_spans(text: str, field: SecretField) -> list[tuple[int, int, str]]:
    """Spans of words tagged as secrets, without quotes and marks around them."""
    words = list(WORD.finditer(text))
    if not words:
        return []
    tags = field.tags(np.array([word_features(w[0], field.names) for w in words]), file_kind(text))
    found: list[list[int]] = []
    for word, tag in zip(words, tags):
        if tag == BEGIN:
            found.append([word.start(), word.end()])
        elif tag == INSIDE:
            found[-1][1] = word.end()
    out = []
    for start, end in found:
        inner = text[start:end].strip(MARKS)
        if inner:
            start += text[start:end].index(inner)
            out.append((start, start + len(inner), LEARNED))
    return out


def _may_hold(texts: pa.Array, field: SecretField) -> np.ndarray:
    """Texts in which some word's scores could make up for the steps to tag it as a secret."""
    words, starts = words_of(texts)
    coded = words.dictionary_encode()
    features = all_features(coded.dictionary, field.names)
    # A neighbour's part in the gain of either tag over "outside".
    gain = (field.words[..., 1:] - field.words[..., :1]).astype(np.float32)
    own, prior, following = (np.where(features[..., None] >= 0, g[features], 0).sum(axis=1) for g in gain)
    code = coded.indices.to_numpy()
    total = own[code]
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    joined = (text[1:] == text[:-1])[:, None]
    total[1:] += np.where(joined, prior[code[:-1]], 0)
    total[:-1] += np.where(joined, following[code[1:]], 0)
    total += (field.files[:, 1:] - field.files[:, :1]).max(axis=0)
    hit = total.max(axis=1) + field.room() > -1e-3
    return np.bincount(text[hit], minlength=len(texts)) > 0


def _spans_of(texts: pa.Array, field: SecretField | None) -> list[list[tuple[int, int, str]]]:
    fixed = pc.match_substring_regex(texts, HINT).to_numpy(zero_copy_only=False)
    learned = _may_hold(texts, field) if field else np.zeros(len(texts), bool)
    out: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(fixed | learned):
        text = texts[i].as_py()
        out[i] = fixed_spans(text) if fixed[i] else []
        if learned[i]:
            out[i] += learned_spans(text, field)
            order = [*(k[0] for k in KINDS), LEARNED]
            out[i].sort(key=lambda s: (s[0], order.index(s[2])))
    return out


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: start, end (in code points) and kind of every secret of each text.

    Kinds are those of the fixed patterns, which are always reported, and ``learned`` for what the field
    finds, whether or not a pattern matches there too.  Null and empty texts have none.  Repeated rows and null ids stay; other columns are
    ignored.
    """
    field = docs.sparkSession.sparkContext.broadcast(learn_secrets(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            for part in slices(batch):
                spans = [[dict(zip(("start", "end", "kind"), s)) for s in found]
                         for found in _spans_of(part.column("text"), field.value)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)],
                                                 ["doc_id", "spans"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``, and ``n_chars`` to match.

    Texts without secrets, nulls among them, stay as they are.
    """
    field = docs.sparkSession.sparkContext.broadcast(learn_secrets(docs))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, FILTERED_BYTES):
                texts = part.column("text").to_pylist()
                for i, spans in enumerate(_spans_of(pc.fill_null(part.column("text"), ""), field.value)):
                    if spans:
                        texts[i] = _masked(texts[i], spans, mark)
                yield part.set_column(at, "text", pa.array(texts, part.column("text").type))
            free_memory()

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return out


def _masked(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])
