"""Language and quality: accuracy on held-out rows, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.llm import language, quality, queries


def test_languages_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    held = queries.document_languages(spark, base).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert held.where("rejected").count() == 0


# Made up for the test: texts in languages that no document has.
UNLEARNED = [
    "Il governo ha annunciato oggi una nuova legge per aiutare le famiglie che vivono nelle grandi città. Molti cittadini sperano "
    "che i prezzi delle case scendano presto, perché gli stipendi non bastano più. La squadra ha vinto la partita di ieri sera dopo "
    "una lunga battaglia sul campo. Le aziende devono presentare i documenti entro la fine del mese, altrimenti pagano una multa.",
    "O governo anunciou hoje uma nova lei para ajudar as famílias que vivem nas grandes cidades. Muitos cidadãos esperam que os "
    "preços das casas desçam em breve, porque os salários já não chegam. A equipa venceu o jogo de ontem à noite depois de uma longa "
    "batalha em campo. As empresas devem apresentar os documentos até ao fim do mês, caso contrário terão de pagar uma multa.",
    "De regering heeft vandaag een nieuwe wet aangekondigd om gezinnen te helpen die in de grote steden wonen. Veel burgers hopen "
    "dat de huizenprijzen snel dalen, omdat de lonen niet meer genoeg zijn.",
    "Rząd ogłosił dzisiaj nową ustawę, która ma pomóc rodzinom mieszkającym w dużych miastach.",
]


def test_texts_in_unlearned_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held = F.col("doc_id") % 3 == 1
    odd = spark.createDataFrame([(-i, chr(0x4E00 + 50 * i) * 30, "es") for i in range(3)], docs.schema)  # made-up wrong labels
    model = language.fit(docs.where(~held).union(odd))
    unlearned = spark.createDataFrame([(t,) for t in UNLEARNED], "text string")
    assert language.identify(unlearned, model).where("lang_rejected").count() == len(UNLEARNED)
    assert language.identify(docs.where(held), model).where("lang_rejected").count() == 0


def test_languages_of_odd_rows(spark, docs):
    rows = language.identify(docs, language.fit(docs)).collect()
    assert len(rows) == 9
    for r in rows:
        has_letter = bool((r.text or "").strip())
        assert (r.lang_pred == "und", r.lang_rejected or has_letter) == (not has_letter, True)
        assert 0 <= r.lang_score <= 1
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    held = queries.document_quality(spark, base).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97


def test_quality_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (8, 0), (None, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality.score(docs, quality.fit(docs, known, "quality")).collect()
        assert len(rows) == 9 and all(0 <= r.quality_score <= 1 for r in rows)
