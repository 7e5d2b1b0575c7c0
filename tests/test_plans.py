"""Physical plan checks: the default jobs stay in the JVM and keep the intended shape."""

import pytest

from tickerlens.plans import audits, history, holdings, prices, reports, stages


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    stages.news_sentiment,
    stages.ticker_intelligence,
    stages.portfolio_signals,
    reports.ticker_topics,
    reports.score_sentiment_guarded,
    history.signal_backfill_daily,
    history.ticker_sentiment_trend,
    audits.related_ticker_pairs,
    holdings.portfolio_signals_by_account,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairwise_joins(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_digest_limits_before_the_shuffle(spark, sf0001):
    plan = executed_plan(reports.ticker_headline_digest(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedup_combines_on_the_map_side(spark, sf0001):
    plan = executed_plan(stages.news_raw(spark, sf0001))
    assert "partial_min_by" in plan


def test_lookback_and_columns_reach_the_scan(spark, sf0001):
    df = audits.dedup_report(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(datetime," in plan and "LessThan(datetime," in plan
    assert "ReadSchema: struct<id:bigint,datetime:bigint>" in plan


def test_summary_stays_out_of_scans_that_do_not_use_it(spark, sf0001):
    for job in (audits.clean_profile, audits.ticker_article_share, reports.ticker_headline_digest):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "summary:string" not in plan, job.__name__


def test_quantiles_count_the_lexicon_once_per_text(spark, sf0001):
    plan = executed_plan(reports.sentiment_score_quantiles_approx(spark, sf0001))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("regexp_extract_all" in line for line in filters)


def test_texts_are_cut_into_words_once_for_both_word_lists(spark, sf0001):
    plan = stages.news_sentiment(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_accounts_are_dealt_out_before_their_days_are_added_up(spark, sf0001):
    plan = prices.account_value_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(account_id" in line]
    assert dealt and not any("Valuation_Date" in line for line in dealt)
