"""Text encoders: turn a text column into vectors, in Arrow batches.

Every encoder exposes ``encode(text) -> Column`` returning
``struct<vector: array<double>, failed: boolean, elapsed_ms: double>``:

* ``vector``     - the encoding, or null when the text is null or encoding failed;
* ``failed``     - true when the encoder raised for this row;
* ``elapsed_ms`` - encoding time charged to the row (batch time / batch rows),
  model loading excluded.

Two implementations:

* :class:`HashingEncoder` - signed feature hashing (Weinberger et al., 2009),
  deterministic and offline. Texts are lower-cased and tokenised as Arrow arrays, a
  few at a time, their distinct tokens hashed through a bounded per-worker cache, and
  turned into vectors by one vectorised ``bincount``. It is lexical, not semantic.
* :class:`SentenceModelEncoder` - a pretrained sentence model exported to ONNX
  (for example all-MiniLM-L6-v2, 384 values), loaded once per Python worker and
  used for inference only, in batches.

Custom encoders subclass :class:`BatchEncoder` and implement ``encode_batch``.
"""

from __future__ import annotations

import functools
import hashlib
import time
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_TYPE = T.StructType([
    T.StructField("vector", T.ArrayType(T.DoubleType())),
    T.StructField("failed", T.BooleanType()),
    T.StructField("elapsed_ms", T.DoubleType()),
])
_RESULT_ARROW = pa.struct([
    pa.field("vector", pa.list_(pa.float64())),
    pa.field("failed", pa.bool_()),
    pa.field("elapsed_ms", pa.float64()),
])

HASH_WIDTH = 384
_SIGN_BIT = 2**31


def hashed_matrix(hashes: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    """Signed, L2-normalised hashing vectors, one row per text.

    ``hashes[i]`` is a token hash belonging to text ``rows[i]``. Counts are
    integers, so the squared norm is exact and the result is reproducible.
    """
    sign = np.where(hashes >= _SIGN_BIT, -1.0, 1.0)
    slots = rows.astype(np.int64) * width + (hashes % width)
    counts = np.bincount(slots, weights=sign, minlength=n_rows * width).reshape(n_rows, width)
    norms = np.sqrt(np.einsum("ij,ij->i", counts, counts))
    safe = np.where(norms > 0, norms, 1.0)
    return counts / safe[:, None]


def _vectors_to_arrow(matrix: np.ndarray, valid: np.ndarray) -> pa.Array:
    n, width = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    values = pa.array(matrix.reshape(-1), type=pa.float64())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid))


# Tokens: maximal runs of ASCII lower-case letters and digits after lower-casing.
_IN_TOKEN = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8))
# Hashes of recently seen tokens, per Python worker; bounded so memory does not
# grow with the vocabulary of the data. Frequent tokens stay in it; of keys and
# numbers, which hardly recur, a larger one would only keep more.
TOKEN_CACHE_SIZE = 1 << 15


@functools.lru_cache(maxsize=TOKEN_CACHE_SIZE)
def token_hash(token: str) -> int:
    """First 8 hex digits of the token's MD5 (of its UTF-8 bytes) as an unsigned integer."""
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All tokens of the texts in their order, and for each the number of its text."""
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.string())
    borders = np.frombuffer(lower.buffers()[1], np.int32)[lower.offset: lower.offset + len(lower) + 1] if len(lower) else np.zeros(1, np.int32)
    if borders[0] == borders[-1]:
        return pa.array([], pa.string()), np.zeros(0, dtype=np.int64)
    data = np.frombuffer(lower.buffers()[2], np.uint8)[borders[0]: borders[-1]]
    firsts = borders[:-1] - borders[0]
    inside = _IN_TOKEN[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    within = firsts[firsts < len(data)]
    starts[within] = inside[within]  # no token goes on into the next text
    at = np.flatnonzero(starts)
    # Without the bytes between them, tokens lie end to end, as Arrow stores strings.
    ends = np.cumsum(inside, dtype=np.int32)
    offsets = np.append(ends[at] - 1, ends[-1]).astype(np.int32)
    found = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return found, np.searchsorted(firsts, at, side="right") - 1


# Texts are encoded a few at a time, so that a task's memory depends neither on
# the size of its Arrow batches nor on the length of their texts.
PIECE_ROWS = 256
PIECE_BYTES = 1 << 20


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch into runs of at most ``PIECE_ROWS`` texts and about ``PIECE_BYTES``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(size) // PIECE_BYTES + np.arange(len(texts)) // PIECE_ROWS
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def _results(vectors: pa.Array, failed: np.ndarray, elapsed: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([vectors, pa.array(failed), pa.array(elapsed)], fields=list(_RESULT_ARROW))


def _hash_piece(texts: pa.Array) -> pa.Array:
    start = time.perf_counter()
    n = len(texts)
    found, rows = tokens(texts)
    coded = found.dictionary_encode()  # a token is hashed once, however often it occurs
    hashes = np.array([token_hash(t) for t in coded.dictionary.to_pylist()], dtype=np.int64)[coded.indices.to_numpy()]
    matrix = hashed_matrix(hashes, rows, n, HASH_WIDTH)
    vectors = _vectors_to_arrow(matrix, texts.is_valid().to_numpy(zero_copy_only=False))
    per_row = (time.perf_counter() - start) * 1000.0 / max(n, 1)
    return _results(vectors, np.zeros(n, dtype=bool), np.full(n, per_row))


@F.arrow_udf(RESULT_TYPE)
def _hashing_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield from map(_hash_piece, pieces(texts))


def _ship() -> None:
    from pyspark.sql import SparkSession

    from rowvec.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


class Encoder:
    """Base class: ``encode`` maps a text column to the result struct."""

    width: int = HASH_WIDTH
    name: str = "encoder"
    runs_model: bool = False  # encoding a row takes far longer than moving it

    def encode(self, text: Column) -> Column:
        raise NotImplementedError


class HashingEncoder(Encoder):
    """Signed feature hashing into 384 slots, normalised to unit length.

    For each token occurrence, with ``h`` the first 8 hex digits of the token's
    MD5 read as an unsigned integer, add -1 at slot ``h % 384`` when
    ``h >= 2**31`` and +1 otherwise; then divide by the Euclidean norm unless
    it is zero. Null text gives a null vector. The whole text is used.
    """

    name = "hashing-384"

    def encode(self, text: Column) -> Column:
        _ship()
        return _hashing_vectors(text)


# One loaded model per Python worker process, keyed by encoder identity.
_MODEL_CACHE: dict[str, object] = {}


class BatchEncoder(Encoder):
    """Encoder that runs a Python model over batches of texts.

    Subclasses implement ``load`` (called once per worker) and
    ``encode_batch(model, texts) -> ndarray (len(texts), width)``. When a batch
    fails, its rows are retried one by one so a bad row fails alone.
    """

    batch_size: int = 64

    def cache_key(self) -> str:
        """Identifies the loaded model: the class and everything the encoder was built with."""
        return f"{type(self).__module__}.{type(self).__qualname__}:{id(type(self))}:{sorted(vars(self).items())!r}"

    def load(self) -> object:
        return None

    def encode_batch(self, model: object, texts: Sequence[str]) -> np.ndarray:
        raise NotImplementedError

    def _model(self) -> object:
        key = self.cache_key()
        if key not in _MODEL_CACHE:
            _MODEL_CACHE[key] = self.load()
        return _MODEL_CACHE[key]

    def _encode_piece(self, texts: Sequence[str | None]) -> pa.Array:
        model = self._model()
        n = len(texts)
        vectors: list = [None] * n
        failed = np.zeros(n, dtype=bool)
        elapsed = np.zeros(n)
        present = [i for i, t in enumerate(texts) if t is not None]
        for lo in range(0, len(present), self.batch_size):
            chunk = present[lo: lo + self.batch_size]
            start = time.perf_counter()
            try:
                out = np.asarray(self.encode_batch(model, [texts[i] for i in chunk]), float)
                if out.shape[0] != len(chunk):
                    raise ValueError("encoder returned a wrong number of vectors")
                per_row = (time.perf_counter() - start) * 1000.0 / len(chunk)
                for j, i in enumerate(chunk):
                    vectors[i] = out[j]
                    elapsed[i] = per_row
            except Exception:
                for i in chunk:
                    one = time.perf_counter()
                    try:
                        vectors[i] = np.asarray(self.encode_batch(model, [texts[i]]), float)[0]
                    except Exception:
                        failed[i] = True
                    elapsed[i] = (time.perf_counter() - one) * 1000.0
        return _results(pa.array(vectors, pa.list_(pa.float64())), failed, elapsed)

    def encode_udf(self):
        """The vectorised UDF (text -> result struct) running this encoder."""
        _ship()
        encoder = self

        @F.arrow_udf(RESULT_TYPE)
        def _encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for piece in pieces(texts):
                    yield encoder._encode_piece(piece.to_pylist())

        return _encode

    def encode(self, text: Column) -> Column:
        return self.encode_udf()(text)


RUN_PIECES = 512  # word pieces in one run of a sentence model: their vectors stay in the processor's cache


def _words_stand_alone(tokenizer: object) -> bool:
    """Whether a text has the word pieces of its parts between spaces, one after the other, as in BERT's vocabularies."""
    from tokenizers.normalizers import BertNormalizer
    from tokenizers.pre_tokenizers import BertPreTokenizer

    return (isinstance(tokenizer.normalizer, BertNormalizer) and isinstance(tokenizer.pre_tokenizer, BertPreTokenizer)
            and not any(" " in t.content for t in tokenizer.get_added_tokens_decoder().values()))


def word_pieces(tokenizer: object, texts: Sequence[str]) -> list[np.ndarray]:
    """Numbers of each text's word pieces. Words that occur more than once in the texts are looked up once."""
    texts = pa.array(texts, pa.string())
    parts = pc.split_pattern(texts, " ") if _words_stand_alone(tokenizer) else pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
    coded = parts.flatten().dictionary_encode()
    found = [e.ids for e in tokenizer.encode_batch_fast(coded.dictionary.to_pylist(), add_special_tokens=False)]
    size = np.array([len(ids) for ids in found], dtype=np.int64)
    known, first = np.array([i for ids in found for i in ids], dtype=np.int64), np.cumsum(size) - size
    part = coded.indices.to_numpy()
    ends = np.append(0, np.cumsum(size[part]))
    pieces = known[np.repeat(first[part] - ends[:-1], size[part]) + np.arange(ends[-1])]
    return np.split(pieces, ends[parts.offsets.to_numpy()[1:-1]])


class SentenceModelEncoder(BatchEncoder):
    """A pretrained sentence model exported to ONNX, with its ``tokenizer.json``.

    ``model_dir`` must hold ``model.onnx`` and ``tokenizer.json`` and be
    readable from every executor (shared storage or shipped with the job).
    Instead, ``files`` may hold the content of both, which travels with the job.
    Texts are read in windows of ``max_tokens`` word pieces. The vectors of all
    pieces are averaged over the windows and the mean is brought to unit length,
    as the sentence-transformers pipeline of all-MiniLM-L6-v2 does for one window.
    """

    name = "sentence-model"
    runs_model = True

    def __init__(self, model_dir: str | None = None, width: int = 384, max_tokens: int = 256,
                 batch_size: int = 256, threads: int = 1, files: dict[str, bytes] | None = None):
        self.model_dir = model_dir
        self.files = files
        self.width = width
        self.max_tokens = max_tokens
        self.batch_size = batch_size
        self.threads = threads

    def cache_key(self) -> str:
        digests = {name: hashlib.sha256(data).hexdigest() for name, data in (self.files or {}).items()}
        return f"sentence-model:{self.model_dir}:{digests}:{self.width}:{self.max_tokens}:{self.threads}"

    def load(self) -> object:
        import os

        import onnxruntime
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # other tasks use the other cores
        if self.files:
            tokenizer = Tokenizer.from_str(self.files["tokenizer.json"].decode("utf-8"))
            model: str | bytes = self.files["model.onnx"]
        else:
            tokenizer = Tokenizer.from_file(os.path.join(self.model_dir, "tokenizer.json"))
            model = os.path.join(self.model_dir, "model.onnx")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        session = onnxruntime.InferenceSession(
            model, options,
            providers=["CPUExecutionProvider"])
        return tokenizer, session

    def encode_batch(self, model: object, texts: Sequence[str]) -> np.ndarray:
        tokenizer, session = model
        example = tokenizer.encode("a")  # shows which pieces the model expects around each window
        own = np.flatnonzero(np.array(example.special_tokens_mask) == 0)
        before, after = example.ids[: own[0]], example.ids[own[-1] + 1:]
        room = self.max_tokens - len(before) - len(after)
        windows, firsts = [], []  # firsts: each text's first window
        for ids in word_pieces(tokenizer, texts):
            firsts.append(len(windows))
            windows += [np.concatenate([before, ids[at: at + room], after]) for at in range(0, max(len(ids), 1), room)]
        size = np.array([len(w) for w in windows])
        sums, start = np.empty((len(windows), self.width)), 0
        # Windows of similar length share a run of the model, so that short ones are hardly padded.
        order = np.argsort(size, kind="stable")
        for end in range(1, len(order) + 1):
            if end == len(order) or (end + 1 - start) * size[order[end]] > RUN_PIECES:
                sums[order[start: end]] = self._pool(session, [windows[i] for i in order[start: end]])
                start = end
        mean = np.add.reduceat(sums, firsts) / np.clip(np.add.reduceat(size, firsts), 1, None)[:, None]
        return mean / np.clip(np.linalg.norm(mean, axis=1, keepdims=True), 1e-12, None)

    @staticmethod
    def _pool(session: object, windows: Sequence[np.ndarray]) -> np.ndarray:
        """Sum of the piece vectors of each window."""
        ids = np.zeros((len(windows), max(map(len, windows))), dtype=np.int64)
        mask = np.zeros_like(ids)
        for i, window in enumerate(windows):
            ids[i, : len(window)] = window
            mask[i, : len(window)] = 1
        feeds = {"input_ids": ids, "attention_mask": mask}
        names = {i.name for i in session.get_inputs()}
        if "token_type_ids" in names:
            feeds["token_type_ids"] = np.zeros_like(ids)
        hidden = session.run(None, {k: v for k, v in feeds.items() if k in names})[0]
        return np.matmul(mask[:, None, :].astype(hidden.dtype), hidden)[:, 0]
