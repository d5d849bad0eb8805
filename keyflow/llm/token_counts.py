"""Token counts through a cache keyed by content and tokenizer digests.

Only texts whose digest the cache lacks are encoded, each once however many
documents share it, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm.tables import read_documents, small_batches, written
from keyflow.llm.words import span_hashes, text_slices
from keyflow.session import scratch_path

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
# Pieces whose counts a process remembers (about 100 bytes each), and pieces encoded at once.
_KNOWN_CHUNKS = 1 << 19
_ENCODED_AT_ONCE = 1 << 12

# Bytes after which a space surely begins a new pre-token: what is no white space and can't end a character that is.
_ENDS_WORD = np.zeros(256, dtype=bool)
_ENDS_WORD[0x21:0x7F] = True


class TokenCounter:
    """Counts tokens as the library does, from the tokenizer file's content.

    A byte-level BPE tokenizer never joins a visible character with white
    space after it. Its texts are therefore cut before such white space, and
    each different piece is encoded once.
    """

    def __init__(self, content: bytes) -> None:
        self._known: dict[int, int] = {}
        if content[:1] == b"{":
            spec = json.loads(content)
            self._library = tokenizers.Tokenizer.from_str(content.decode())
            self._library.no_truncation()
            self._library.no_padding()
            first = spec.get("pre_tokenizer") or {}
            self._cuts = (first.get("type") == "ByteLevel" and first.get("use_regex", True)
                          and not first.get("add_prefix_space") and not spec.get("normalizer")
                          and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or any(map(str.isspace, t["content"]))
                                      for t in spec.get("added_tokens", ())))
        else:
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._cuts = False

    def _encode(self, texts: list[str]) -> list[int]:
        if isinstance(self._library, tokenizers.Tokenizer):
            parts = (texts[at:at + _ENCODED_AT_ONCE] for at in range(0, len(texts), _ENCODED_AT_ONCE))
            return [len(e) for part in parts for e in self._library.encode_batch_fast(part, add_special_tokens=False)]
        return [len(ids) for ids in self._library.encode(texts, num_threads=1)]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        if not self._cuts:
            parts = (self._encode([t or "" for t in texts[a:b].to_pylist()]) for a, b, _, _ in text_slices(texts))
            return np.concatenate([np.empty(0, dtype=np.int64), *parts])
        out = [np.empty(0, dtype=np.int64)]
        for _, _, data, offsets in text_slices(texts):
            cut = np.zeros(len(data) + 1, dtype=bool)
            cut[1:-1] = _ENDS_WORD[data[:-1]] & ((data[1:] == 32) | (data[1:] == 10)) if len(data) else False
            cut[offsets] = True
            cut[len(data)] = False
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            _, first, which = np.unique(keys := span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            names = keys[first].tolist()
            missing = [i for i, name in enumerate(names) if name not in self._known]
            raw, begins, stops = data.tobytes(), starts[first].tolist(), ends[first].tolist()
            found = self._encode([raw[begins[i]:stops[i]].decode() for i in missing])
            if len(self._known) + len(missing) > _KNOWN_CHUNKS:
                self._known = {name: self._known[name] for name in names if name in self._known}
            self._known.update(zip((names[i] for i in missing), found, strict=True))
            sizes = np.array([self._known[name] for name in names], dtype=np.int64)
            total = np.concatenate(([0], np.cumsum(sizes[which])))
            out.append(np.diff(total[np.searchsorted(starts, offsets)]))
        return np.concatenate(out)


@lru_cache(maxsize=1)
def token_counter(content: bytes) -> TokenCounter:
    """The process's counter for a tokenizer file: the library keeps about 35 MB of each one that is made."""
    # Spark keeps all cores busy, so threads of the library would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenCounter(content)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each document (over ``limit`` tokens).

    ``tokenizer_file`` is read once and sent to the tasks. ``cache`` is a
    folder in shared storage, made when missing; without one the counts are
    kept for this run only. The same content counts alike under the same
    tokenizer file, so nothing in the cache ever goes stale. Null texts count
    as empty; rows that repeat an id are each counted.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    version = f"{hashlib.sha256(content.value).hexdigest()}-{tokenizers.__version__}-{sentencepiece.__version__}"
    cache = cache or scratch_path(spark, "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(content.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], pa.array([version] * len(batch), pa.string()),
                 pa.array(counter.counts(batch["text"]), pa.int64())], ["digest", "tokenizer", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rows = written(keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return table.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One document stands for all with its content; the rest of the texts isn't moved.
    misses = (rows.groupBy("digest").agg(F.min(F.struct("doc_id")).alias("first")).join(stored(), "digest", "left_anti")
              .select("digest", F.xxhash64("first.doc_id", "digest").alias("key")))
    misses = written(misses, "token-misses")
    chosen = keyed.withColumn("key", F.xxhash64("doc_id", "digest")).join(misses.select("key"), "key", "left_semi")
    with small_batches(spark):
        chosen.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return (rows.join(stored(), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the documents table under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
