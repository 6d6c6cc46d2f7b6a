"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

Ordinary texts go to the library whole.  A text longer than ``chunk_chars`` would
occupy one task, so it is cut into chunks at fixed positions, which may fall inside
a token.  What token covers a cut is not known beforehand: every vocabulary piece
that fits there is a possible boundary state.  Each chunk is reduced, on its own, to
a max-plus matrix that says which state at its left cut can lead to which state at
its right cut.  Matrices combine associatively; their running product singles out
the state at each cut, and every chunk is then encoded between its known token ends.

Byte-pair encoding has a local rule that makes this exact: a sequence of pieces is
the encoding of a text if and only if each two neighbours are the encoding of their
own text.  Paths therefore weigh 0 or minus infinity, and one path is left.  Where
two neighbouring characters occur in no piece, every path has a token end between
them, so a matrix only takes work from a cut to the next such place.

Defined cases: null and empty texts have no ids and decode to the empty text.  The
library writes spaces as U+2581, so a text's own U+2581 decodes to a space.
Everything else reads back exactly, through byte pieces if need be.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tickerflow.llm.storage import stored

SPACE = "▁"
IDS = "doc_id bigint, part int, ids array<int>"
State = tuple[int, int]  # how far a token reaches before and after a cut


def read_model(path: str) -> bytes:
    """A byte-pair model, changed not to put a space before what it encodes: that may be the middle of a text."""
    with open(path, "rb") as f:
        model = ModelProto.FromString(f.read())
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


class Pieces:
    """What the pieces of a model from :func:`read_model` allow side by side."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [p.id_to_piece(i) for i in range(p.get_piece_size())
                 if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        self.longest = max(map(len, names))
        self.inside = {name[i:i + 2] for name in names for i in range(len(name) - 1)}
        self.names, self.fits = set(names), {}

    def is_token(self, text: str) -> bool:
        """Whether a text can be one token: a character, or a piece that encodes to itself."""
        return len(text) == 1 or text in self.names and self.follows("", text)

    def follows(self, left: str, right: str) -> bool:
        """Whether two tokens can stand side by side."""
        if (left, right) not in self.fits:
            ids = self.processor.encode
            parts = ids(left) + ids(right)
            self.fits[left, right] = ids(left + right) == parts and (bool(left) or len(parts) == 1 or len(right) == 1)
        return self.fits[left, right]

    def splits(self, text: str, at: int) -> bool:
        """Whether every encoding has a token end before ``text[at]``."""
        return at == 0 or text[at - 1:at + 1] not in self.inside

    def states(self, text: str, cut: int) -> list[State]:
        """Tokens that may cover the character before a cut; at the start of a text, none."""
        if cut == 0:
            return [(0, 0)]
        return [(cut - start, end - cut)
                for start in range(max(0, cut - self.longest), cut)
                for end in range(cut, min(len(text), start + self.longest) + 1) if self.is_token(text[start:end])]

    def transfer(self, text: str, left: int, right: int) -> np.ndarray:
        """Max-plus matrix from the states at cut ``left`` to those at cut ``right``."""
        origins, targets = self.states(text, left), self.states(text, right)
        matrix = np.full((len(origins), len(targets)), -np.inf)
        ends: dict[int, list[tuple[int, str, int]]] = defaultdict(list)  # end -> start, token, bits of its origins
        for i, (before, after) in enumerate(origins):
            ends[left + after].append((left - before, text[left - before:left + after], 1 << i))
        last_split = next((p for p in range(right - 1, left - 1, -1) if self.splits(text, p)), None)
        at = left
        while ends:
            here = ends.pop(at, [])
            if here and at >= right:
                for start, _, bits in here:
                    j = targets.index((right - start, at - right))
                    matrix[[i for i in range(len(origins)) if bits >> i & 1], j] = 0
            elif here:
                if last_split is not None and at < last_split and self.splits(text, at):
                    # All paths meet here and at the last split: what lies between changes nothing.
                    every = 0
                    for _, _, bits in here:
                        every |= bits
                    at, here = last_split, [(last_split, "", every)]
                free = self.splits(text, at)
                for end in range(at + 1, min(len(text), at + self.longest) + 1):
                    token = text[at:end]
                    if self.is_token(token):
                        bits = 0
                        for _, before, origin in here:
                            if free or self.follows(before, token):
                                bits |= origin
                        if bits:
                            ends[end].append((at, token, bits))
            at += 1
        return matrix


def compose(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each chunk's right cut on the best path through all chunks."""
    reached = list(accumulate(matrices, compose))
    states = [int(reached[-1][0].argmax())]
    for before, matrix in zip(reached[-2::-1], matrices[:0:-1]):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def _chunks(giants: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """Chunks with their surroundings, and how far the states at the right cut reach."""
    margin = Pieces(model).longest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = SPACE + row["text"].replace(" ", SPACE)
                for part, at in enumerate(range(0, len(text), chunk_chars)):
                    start = max(0, at - margin)
                    piece = text[start:at + chunk_chars + margin]
                    yield pa.RecordBatch.from_pylist([{
                        "row": row["row"], "doc_id": row["doc_id"], "part": part, "piece": piece,
                        "from": at - start, "to": min(at + chunk_chars, len(text)) - start}], schema)

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("piece", pa.string()),
                        ("from", pa.int32()), ("to", pa.int32())])
    cut = giants.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, "row bigint, doc_id bigint, part int, piece string, `from` int, `to` int")
    return stored(cut, "text-chunks").repartition("row", "part")


def _encode_giants(giants: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    shared = giants.sparkSession.sparkContext.broadcast(model)
    chunks = _chunks(giants, model, chunk_chars)

    def reduce_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(shared.value)
        for frame in frames:
            rows = []
            for r in frame.to_dict("records"):
                matrix = pieces.transfer(r["piece"], r["from"], r["to"])
                reach = [after for _, after in pieces.states(r["piece"], r["to"])]
                rows.append((r["row"], r["part"], matrix.ravel().tolist(), reach))
            yield pd.DataFrame(rows, columns=["row", "part", "matrix", "reach"])

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        matrices = [np.array(m).reshape(-1, len(reach)) for m, reach in zip(frame["matrix"], frame["reach"])]
        ends = [int(reach[state]) for reach, state in zip(frame["reach"], boundary_states(matrices))]
        return pd.DataFrame({"row": frame["row"], "part": frame["part"], "skip": [0, *ends[:-1]], "reach": ends})

    def encode_between(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(shared.value)
        for frame in frames:
            ids = [pieces.processor.encode(r["piece"][r["from"] + r["skip"]:r["to"] + r["reach"]]) for r in frame.to_dict("records")]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "part": frame["part"], "ids": ids})

    ends = (
        chunks.mapInPandas(reduce_chunks, "row bigint, part int, matrix array<double>, reach array<int>")
        .groupBy("row").applyInPandas(combine, "row bigint, part int, skip int, reach int")
    )
    return chunks.join(ends, ["row", "part"]).mapInPandas(encode_between, IDS)


def encode(documents: DataFrame, model_file: str, chunk_chars: int = 1 << 16) -> DataFrame:
    """``doc_id``, ``part`` and ``ids``: one row per document, or per chunk of a giant one.

    The ids of a document's parts, in order, are those of the whole text.
    """
    model = read_model(model_file)  # a vocabulary of bounded size
    shared = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                own = batch.slice(at, 256)
                ids = processor.encode([t and SPACE + t for t in own.column(1).to_pylist()], num_threads=1)
                yield pa.record_batch([own.column(0), pa.array([0] * len(ids), pa.int32()), pa.array(ids, pa.list_(pa.int32()))],
                                      ["doc_id", "part", "ids"])

    giant = F.length("text") > chunk_chars
    whole = texts.where(~giant).mapInArrow(run, IDS)
    return whole.unionByName(_encode_giants(texts.where(giant), model, chunk_chars))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``; the texts of a document's parts, in order, make up the whole."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                own = batch.slice(at, 256)
                ids, ends = own.column(2).values.to_numpy(), own.column(2).offsets.to_numpy()
                texts = processor.decode([ids[a:b].tolist() for a, b in zip(ends, ends[1:])], num_threads=1)
                texts = [t if part else t[1:] for t, part in zip(texts, own.column(1).to_pylist())]
                yield pa.record_batch([*own.columns, pa.array(texts, pa.string())], ["doc_id", "part", "ids", "text"])

    return encoded.select("doc_id", "part", "ids").mapInArrow(run, f"{IDS}, text string")


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Ids of every document and a digest of the text they decode to.

    ``model_file`` defaults to the byte-pair model in the folder ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(spark.read.parquet(f"{root}/documents.parquet"), model_file)
    return decode(encoded, model_file).select(
        "doc_id", "part", F.size("ids").alias("n_tokens"), "ids",
        F.length("text").alias("text_chars"), F.sha2("text", 256).alias("text_sha256"))
