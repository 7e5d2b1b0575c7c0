"""Backend parity: one lexicon run as Spark expressions and as a Python model behind the UDF path."""

import re

from tickerlens.operators.scoring import LexiconScorer, ModelScorer, apply_scores, score_articles
from tickerlens.operators.topics import ModelTopicScorer, ticker_topics


def lexicon_model_loader(positive, negative):
    def load():
        def words(terms):
            alts = "|".join(re.escape(t) for t in sorted(terms, key=lambda t: (-len(t), t)))
            return re.compile(rf"(?<![^\W])(?:{alts})(?![^\W])") if terms else None

        pos, neg = words(positive), words(negative)

        def predict(texts):
            out = []
            for text in texts:
                low = text.lower()
                p = len(pos.findall(low)) if pos else 0
                n = len(neg.findall(low)) if neg else 0
                w = {"POSITIVE": 1 + 4 * p, "Negative": 1 + 4 * n, "neutral": 2 + 4 * min(p, n)}
                total = sum(w.values())
                out.append([{"label": k, "score": v / total} for k, v in w.items()])
            return out

        return predict

    return load


def keyword_model_loader(labels):
    def load():
        def predict(texts, label_names):
            out = []
            for text in texts:
                low = text.lower()
                row = []
                for _, _, kws in labels:
                    alts = "|".join(re.escape(k) for k in sorted(kws, key=lambda t: (-len(t), t)))
                    h = len(re.findall(rf"(?<![^\W])(?:{alts})(?![^\W])", low)) if kws else 0
                    row.append(h / (h + 1))
                out.append(row)
            return out

        return predict

    return load


def test_sentiment_backends_agree(spark, sf001):
    from tickerlens.plans import stages

    clean = stages.news_clean(spark, sf001, days=None)
    lex = stages.sentiment_scorer(spark, sf001)
    model = ModelScorer(lexicon_model_loader(lex.positive, lex.negative), name=lex.name)
    a = score_articles(clean, lex).collect()
    b = score_articles(clean, model).collect()
    key = lambda r: r.Article_ID
    assert sorted(a, key=key) == sorted(b, key=key)


def test_topic_backends_agree(spark, sf001):
    from tickerlens.operators.topics import headline_digest
    from tickerlens.plans import stages

    digest = headline_digest(stages.news_clean(spark, sf001, days=None))
    kw = stages.topic_scorer(spark, sf001)
    model = ModelTopicScorer(keyword_model_loader(kw.labels), tuple((p, l) for p, l, _ in kw.labels), name="kw-model")
    a = ticker_topics(digest, kw).collect()
    b = ticker_topics(digest, model).collect()
    key = lambda r: r.Ticker
    assert sorted(a, key=key) == sorted(b, key=key)


def test_prediction_labels_are_case_insensitive(spark):
    rows = spark.createDataFrame([("x",)], "t string")

    def load():
        # A made-up model reply with mixed-case labels and no neutral class.
        return lambda texts: [[{"label": "POSITIVE", "score": 0.5}, {"label": "Negative", "score": 0.5}] for _ in texts]

    scored = apply_scores(ModelScorer(load, name="fixed").score_frame(rows, "t")).first()
    assert scored.Sentiment == "positive"
    assert scored.Confidence == 0.5 and scored.Neutral_Score == 0.0 and scored.Sentiment_Score == 0.0


def test_hits_do_not_depend_on_the_number_of_terms(spark):
    few = spark.createDataFrame([("profit", "positive"), ("record profit", "positive"), ("loss", "negative")], "term string, polarity string")
    more = few.union(spark.range(3000).selectExpr("concat('unused', id)", "'positive'"))
    text = spark.createDataFrame([("Record profit, no loss",)], "t string")
    rows = [LexiconScorer.from_table(x).score_frame(text, "t").first()._scores for x in (few, more)]
    assert rows[0] == rows[1]
    assert rows[0].positive == 9 / 20 and rows[0].negative == 5 / 20


def test_precomputed_scores_join_keeps_unscored_articles(spark, sf001):
    from tickerlens import schemas
    from tickerlens.operators.scoring import attach_precomputed_scores
    from tickerlens.plans import stages

    clean = stages.news_clean(spark, sf001)
    lex = stages.sentiment_scorer(spark, sf001)
    inline = score_articles(clean, lex)
    first = clean.select("Article_ID").orderBy("Article_ID").first().Article_ID
    scores = inline.where(f"Article_ID <> {first}").selectExpr(
        "Article_ID", "Positive_Score AS positive", "Negative_Score AS negative", "Neutral_Score AS neutral"
    )
    joined = attach_precomputed_scores(clean, scores, lex.name)
    assert joined.columns == schemas.names(schemas.SENTIMENT)
    assert joined.count() == clean.count()
    missing = joined.where(f"Article_ID = {first}").first()
    assert missing.Sentiment is None and missing.Bullish_Bearish == "Neutral"
    key = lambda r: r.Article_ID
    rest = sorted(joined.where(f"Article_ID <> {first}").collect(), key=key)
    assert rest == sorted(inline.where(f"Article_ID <> {first}").collect(), key=key)
