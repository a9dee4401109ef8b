import os
import zlib

import numpy as np
from corpus_rows import documents, odd_texts
from tokenizers import Tokenizer

from quoteledger.llm.token_files import Encoder, ids_crc32, token_documents, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(texts):
    tokenizer = Tokenizer.from_file(FILE)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path):
    texts = odd_texts()
    folder = f"file://{tmp_path}/tokens"
    manifest = write_token_files(documents(spark, texts), folder, FILE, 2)
    assert sum(r["n_docs"] for r in manifest.collect()) == len(texts)
    rows = sorted(token_documents(spark, folder, ids_crc32, "sum").collect())
    start = 0
    for i, (row, ids) in enumerate(zip(rows, encoded(texts), strict=True)):
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_units_encode_as_whole_texts_do():
    texts = ["don't x'then 'sun it's", "a,b. c ,d\n\n e\t f  ", " (377) 5-5 1st 2nd½ ²x", "naïve Ünï ªº µm", "a\u0085b\x1fc", "<|endoftext|> end", "déjà—vu… “so”"]
    encoder = Encoder(FILE, 2, remembered=3)
    for text, ids in zip(texts, encoded(texts), strict=True):
        assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == ids


def test_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/none", FILE, 2)
    assert token_documents(spark, f"{tmp_path}/none", ids_crc32, "sum").count() == 0
