"""The merge automaton against the tokenizers library, on made-up and on odd texts."""

import os
import random

from tokenizers import Tokenizer

from vitrine.llm import byte_pairs


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    rng = random.Random(3)
    texts = ["", " ", "  a  b\n\n c \t", "a<|endoftext|>b <|endoftext|><|endoftext|>", "it's we'LL  x  y\x1c z\x85", "a" * 5000,
             "=" * 777 + "-" * 333, "\U0001f600\U0001f468‍\U0001f469 é", "0123456789" * 40, "\x00\x01�"]
    for _ in range(600):
        texts.append("".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 127), rng.randrange(160, 1500), rng.randrange(0x3000, 0x3100), 32, 10])) for _ in range(rng.randrange(80))))
        texts.append("".join(rng.choice(["th", "er", "ing", "aa", "zz", " ", "tion", "x", "A", "ß", "''"]) for _ in range(rng.randrange(60))))
    return texts


def test_encodes_and_decodes_like_the_library(spark):
    texts, tokenizer, definition = odd_texts(), library(), byte_pairs.read_definition()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, n_tokens string")
    encoded = byte_pairs.encode(docs, "text", definition)
    got = {r.doc_id: r for r in byte_pairs.decode(encoded.withColumn("ids", encoded["token_ids"]), definition).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(bytes(got[i].ids)).cast("I")) == ids, text
        assert got[i].n_tokens == len(ids)
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    together = byte_pairs.encode(docs, "text", definition, decoded_column="back").select("doc_id", "token_ids", "back")
    assert {r.doc_id: (r.token_ids, r.back) for r in together.collect()} == {i: (r.ids, r.decoded) for i, r in got.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode(docs, "text", byte_pairs.read_definition()).count() == 0
