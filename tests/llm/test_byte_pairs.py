import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from callgate.llm.byte_pairs import WORDS_FILE, document_tokens, merged, tokenized

TEXTS = [
    "Hello, world! It's 2031 and they'll say: naïve café — ok?",
    "",
    None,
    " \t\r\n\x1c\x85  ",
    "ΟΔΥΣΣΕΥΣ ΣΑΣ İstanbul ǅ ﬁ Å Å",
    "日本語のテキスト 한국어 \U0001f600\U0001f468‍\U0001f469 \x00\x7f",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|endoftext <|ENDOFTEXT|>",
    "՘ Ɤ \U0001c0de new letters ￾",
    "x" * 5000 + " " + "abcdefghij" * 700 + "!?" * 3000,
    "don't DON'T 's ''s 'relative",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE)


def expected(path, text):
    library = Tokenizer.from_file(path)
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_tokens_equal_the_librarys(spark, path):
    docs = spark.createDataFrame(list(enumerate(TEXTS + TEXTS[:1])), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in tokenized(docs, path).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS + TEXTS[:1]):
        ids, back = expected(path, text)
        assert np.frombuffer(rows[i]["tokens"], "<u4").tolist() == ids, i
        assert rows[i]["decoded"] == back


def test_whole_table(spark, small_tables, path):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    rows = document_tokens(spark, small_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids, back = expected(path, texts[row["doc_id"]]) if row["doc_id"] % 10 == 0 else (None, None)
        if ids is not None:
            assert row["n_tokens"] == len(ids)
            assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            assert row["decoded_sha256"] == hashlib.sha256(back.encode()).hexdigest()


def test_merging_takes_the_lowest_rank_and_then_the_leftmost_pair():
    merges = {(1, 1): (1, 2), (2, 1): (0, 3), (2, 2): (2, 4)}
    assert merged([1], merges) == [1]
    assert merged([1, 1, 1], merges) == [3]
    assert merged([1, 1, 1, 1], merges) == [3, 1]
    assert merged([1, 1, 5, 1, 1], merges) == [2, 5, 2]
