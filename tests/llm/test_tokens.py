"""Token counts and ids against the tokenizer libraries."""

import base64
import hashlib
import os

import tiktoken
from tokenizers import Tokenizer

from tillroll.llm.byte_bpe import SPLIT_PATTERN, decode, encode, round_trip_digests
from tillroll.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "\n\n  x", "The cat, the CAT; don't!", "a  b\t\n c   ", "Zürich façade ñandú 中文字 　ok then", "x" * 20_000,
    "<|endoftext|> and more<|endoftext|>", "12345 6.7.8 $$$ ### a_b", "emoji 👩‍👩‍👧 é é", "word " * 3000, "aaa aaaa aaaaa",
]
SCHEMA = "doc_id bigint, text string, n_tokens string"


def rows(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "same", None)] * 2, SCHEMA)


def test_counts_match_the_tokenizer(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer, found = Tokenizer.from_file(path), count_tokens(rows(spark), path, 512).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        text = "same" if r.doc_id is None else TEXTS[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_ids_match_and_decode_to_the_text(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {r.doc_id: r for r in rows(spark).select("doc_id", encode("text", path).alias("ids")).withColumn("back", decode("ids", path)).collect()}
    digests = {r.doc_id: r for r in round_trip_digests(rows(spark), path).collect()}
    for i, text in enumerate(TEXTS):
        wanted = library.encode_ordinary(text or "")
        assert ids[i].ids == wanted and bytes(ids[i].back) == (text or "").encode()
        assert digests[i].n_tokens == len(wanted)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, wanted)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert round_trip_digests(rows(spark).limit(0), path).count() == 0
