import os

from txnrisk.llm import bpe, unigram_counts


def test_tokens_made_in_tasks_decode_and_count(spark):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "word_bpe_49k.json")
    documents = spark.createDataFrame([(1, "Two words"), (2, None), (2, "")], "doc_id long, text string")
    encoded = bpe.encode_documents(documents, path)
    decoded = bpe.decode_documents(encoded, path).collect()
    assert sorted((r.doc_id, r.text) for r in decoded) == [(1, "two</w> words</w>"), (2, ""), (2, "")]
    pieces = unigram_counts.ranked_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    assert sorted(r.n_tokens > 0 for r in unigram_counts.count_tokens(documents, pieces).collect()) == [False, False, True]
