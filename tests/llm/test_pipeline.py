import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_it_kept(spark, data_root, monkeypatch):
    given = []

    def watched(stage):
        def step(spark, docs, sf_dir):
            given.append(docs)
            return stage(spark, docs, sf_dir)

        return step

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    tokens = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert len(given) == 5 and all(docs.columns == given[0].columns for docs in given)
    documents, good, own, single, clean = ({r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()} for docs in given)
    assert 0 < len(good) < len(documents) and good.items() <= documents.items()
    assert own.keys() <= good.keys() and all(set(text.split("\n")) <= set(good[i].split("\n")) for i, text in own.items())
    assert single.items() <= own.items() and len(set(single.values())) == len(single)
    assert clean.items() <= single.items() and clean
    assert {r.doc_id for r in tokens} == clean.keys() and len(tokens) == len(clean)
    assert all(r.n_tokens == len(r.ids) and (r.n_tokens > 0) == bool(clean[r.doc_id].strip()) for r in tokens)
