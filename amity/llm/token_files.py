"""Write token ids as flat binary files and read them back by memory map.

Documents are range-partitioned and sorted by id. Each task writes, below one
shared folder, a file of unsigned ids (``.ids``: every document followed by an end
id; 16 bits each where the vocabulary allows, else 32), a file of signed 64-bit document ids (``.docs``) and a file of
64-bit offsets (``.offsets``, in ids, one more than documents), all
little-endian. The manifest lists the file of each partition with the number of
ids in all partitions before it (a prefix sum), which is what turns a file's
offsets into corpus offsets.

A task names its files anew at each attempt, and only the files of the attempt
that Spark accepted enter the manifest, so lost executors leave no half-written
or repeated data in the corpus.
"""

from __future__ import annotations

import functools
import json
import uuid
import zlib
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from amity.llm.files import open_folder, open_random
from amity.llm.text import stored
from amity.session import scratch_path

#: How byte-level tokenizers cut a text before merging.
BYTE_LEVEL_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words remembered per worker; only a matter of memory.
REMEMBERED = 300_000


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: itself if printable, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class _Parts(dict):
    """Ids of the parts between which a byte-level tokenizer never merges."""

    def __init__(self, tokenizer: Tokenizer, code: str):
        super().__init__()
        self.tokenize, self.letters, self.code = tokenizer.model.tokenize, _byte_letters(), code

    def ids(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.tokenize(letters)]).tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.ids(part)
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = ids
        return ids


class _Pieces(dict):
    """Ids of what follows a single space up to the next one.

    A space after a character other than white space always starts a new part,
    so such pieces can be encoded, and remembered, one by one.
    """

    def __init__(self, parts: _Parts):
        super().__init__()
        self.parts = parts

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():  # one part, which need not be remembered twice
            ids = self.parts.ids(" " + piece)
        elif not piece or piece[-1].isspace():
            raise ValueError("white space before a space")
        else:
            ids = b"".join(map(self.parts.__getitem__, BYTE_LEVEL_SPLIT.findall(" " + piece)))
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """``tokenizers`` encoding without added special tokens, as little-endian ids.

    Repeated words are looked up where the tokenizer is plain byte-level BPE.
    Texts that spell a special token, and other tokenizers, take the library's
    own whole-text path; the ids are the same.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        #: Bytes of an id.
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        parsed = json.loads(definition)
        split = parsed.get("pre_tokenizer") or {}
        self.by_word = (
            parsed.get("normalizer") is None and parsed["model"].get("type") == "BPE"
            and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
            and split.get("use_regex", True) and not parsed["model"].get("dropout")
            and not parsed.get("truncation") and not parsed.get("padding"))
        self.special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.parts = _Parts(self.tokenizer, "H" if self.width == 2 else "I")
        self.pieces = _Pieces(self.parts)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=f"<u{self.width}").tobytes()
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return b"".join([*map(self.parts.__getitem__, BYTE_LEVEL_SPLIT.findall(first)),
                                 *map(self.pieces.__getitem__, rest)])
            except ValueError:
                pass
        return b"".join(map(self.parts.__getitem__, BYTE_LEVEL_SPLIT.findall(text)))


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process, so that later tasks find its words."""
    return Encoder(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None,
                      end_id: int = 0) -> DataFrame:
    """Write the ids of every text in ascending ``doc_id`` order; return the manifest.

    The manifest has ``partition``, ``path`` (without file ending), ``width`` (bytes
    of an id), ``n_docs``, ``n_ids``, ``n_unnamed`` and ``base`` (ids in earlier partitions). Null
    texts are empty documents: just the end id. Rows without an id come first;
    ``n_unnamed`` counts them, as their number in ``.docs`` means nothing. Rows
    that share an id are ordered by text. ``folder`` must be one that every
    executor can write to; by default a new one below the shared folder.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    width = encoder(definition).width
    end = end_id.to_bytes(width, "little")

    def write(batches):
        encode = encoder(definition).encode
        store, root = open_folder(folder)
        partition = TaskContext.get().partitionId()
        name = f"part-{partition:06d}-{uuid.uuid4().hex}"
        n_docs = n_ids = n_unnamed = 0
        with (store.open_output_stream(f"{root}/{name}.ids") as ids_file,
              store.open_output_stream(f"{root}/{name}.docs") as docs_file,
              store.open_output_stream(f"{root}/{name}.offsets") as offsets_file):
            offsets_file.write(np.zeros(1, dtype="<i8").tobytes())
            for batch in batches:
                sizes = []
                for text in batch.column("text"):
                    ids = encode(text.as_py()) + end
                    ids_file.write(ids)
                    sizes.append(len(ids) // width)
                offsets_file.write((n_ids + np.cumsum(sizes, dtype="<i8")).tobytes())
                names = batch.column("doc_id")
                docs_file.write(names.fill_null(0).to_numpy().astype("<i8").tobytes())
                n_docs, n_ids, n_unnamed = n_docs + len(sizes), n_ids + sum(sizes), n_unnamed + names.null_count
        row = [partition, f"{folder}/{name}", width, n_docs, n_ids, n_unnamed]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("partition", "path", "width", "n_docs", "n_ids", "n_unnamed"), row))] if n_docs else [],
            schema=pa.schema([("partition", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()),
                              ("n_ids", pa.int64()), ("n_unnamed", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    manifest = stored(ordered.mapInArrow(
        write, "partition int, path string, width int, n_docs long, n_ids long, n_unnamed long"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, batch_docs: int = 10_000) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    The checksum is that of the ids as 32-bit numbers, whatever their width in the files.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches):
        for file in (row for batch in batches for row in batch.to_pylist()):
            with (open_random(file["path"] + ".ids") as ids, open_random(file["path"] + ".docs") as names,
                  open_random(file["path"] + ".offsets") as offsets):
                for first in range(0, file["n_docs"], batch_docs):
                    size = min(batch_docs, file["n_docs"] - first)
                    at = np.frombuffer(offsets.read_at(8 * (size + 1), 8 * first), dtype="<i8")
                    unnamed = np.arange(first, first + size) < file["n_unnamed"]
                    named = np.frombuffer(names.read_at(8 * size, 8 * first), dtype="<i8")
                    width = file["width"]
                    own = (ids.read_at(width * int(b - a), width * int(a)) for a, b in zip(at, at[1:]))
                    sums = [zlib.crc32(np.frombuffer(x, f"<u{width}").astype("<u4")) for x in own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(named, mask=unnamed), pa.array(at[:-1] + file["base"]),
                         pa.array(np.diff(at)), pa.array(sums, pa.int64())], schema=schema)

    partitions = max(1, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (manifest.select("path", "width", "n_docs", "n_unnamed", "base").repartition(partitions)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
