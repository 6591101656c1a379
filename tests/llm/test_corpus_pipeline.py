"""The whole pipeline from documents to packed sequences."""

import corpus_pipeline


def test_all_stages(spark, medium):
    packed = corpus_pipeline.run(spark, medium).collect()
    assert packed
    sequences, documents = {}, {}
    for piece in packed:
        sequences.setdefault(piece.sequence_id, []).append(piece)
        documents.setdefault(piece.doc_id, []).append(piece)
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        size = sum(p.length for p in pieces)
        assert size == 2048 or size & (size - 1) == 0 and size < 2048
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        starts = [(p.doc_id, p.start) for p in pieces]
        assert len(set(starts)) == len(starts)  # no two copies of a document share a sequence
    for pieces in documents.values():  # every copy is there in full
        assert sum(p.length for p in pieces) % pieces[0].doc_tokens == 0
    assert max(sum(p.length for p in pieces) // pieces[0].doc_tokens for pieces in documents.values()) > 1
