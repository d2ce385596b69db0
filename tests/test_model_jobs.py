"""Laws of jobs whose exact numbers depend on a fitted model or a random draw."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from shopmetrics.plans import jobs, learning, line_models, models, reports as reports_plan
from shopmetrics.session import job_dir


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_outlier_fences(spark, folder):
    sales = jobs.load_sales(spark, folder).toPandas()
    inside = True
    for column in ("totalbasket", "totalprice"):
        values = sales[column].astype(float)
        low, high = values.quantile(0.25), values.quantile(0.75)
        inside &= (values >= low - 1.5 * (high - low)) & (values <= high + 1.5 * (high - low))
    found = jobs.filter_iqr_outliers(spark, folder).toPandas()
    assert set(found.orderdetailid) == set(sales.orderdetailid[inside])
    assert found.removed_share.iloc[0] == pytest.approx(1 - inside.mean())


def test_jittered_rows_stay_near_their_source(spark, folder):
    sales = jobs.load_sales(spark, folder).toPandas().set_index("orderdetailid")
    found = jobs.resample_with_jitter(spark, folder).toPandas()
    assert sorted(found.sample_no) == list(range(1, len(found) + 1))
    source = sales.loc[found.orderdetailid]
    for column in ("unitprice", "totalprice"):
        off = found[column].to_numpy() - source[column].astype(float).to_numpy()
        spread = sales[column].astype(float).std()
        assert 0 < abs(off[~(off != off)]).max() < 0.07 * spread


def test_class_weights_come_from_training_rows(spark):
    from shopmetrics.plans.learning import balanced_weights

    rows = [(1.0, "train")] * 3 + [(0.0, "train")] + [(0.0, "test")] * 6
    weights = {r.label: r.weight for r in balanced_weights(
        spark.createDataFrame(rows, "label double, split string"), "label").collect()}
    assert weights == {1.0: pytest.approx(4 / 6), 0.0: pytest.approx(2.0)}


def test_purchase_scores_tell_buyers_apart(spark, folder):
    from shopmetrics.operators import customers

    found = models.purchase_model(spark, folder).toPandas().set_index("userid")
    bought = customers.future_labels(jobs.load_sales(spark, folder)).toPandas().set_index("userid").purchase_next90
    assert found.purchase_prob.between(0, 1).all()
    assert ((found.purchase_prob >= 0.5) == (found.purchase_pred == 1)).all()
    train = found[found.split == "train"]
    bought = bought.loc[train.index].astype(int)
    assert train.purchase_prob[bought == 1].mean() > train.purchase_prob[bought == 0].mean()


def test_trees_without_a_set_depth_grow_fully(spark, folder, monkeypatch):
    def depth(estimator):
        return estimator.getOrDefault(estimator.growth)["depth"]

    depths = {"decision_tree": depth(line_models._line_estimator("decision_tree", 1))}

    def compare(train, test, stages, makers):
        depths["random_forest"] = depth(makers["random_forest"]())
        return spark.createDataFrame([("random_forest", 1.0)], "model string, f1 double"), {}

    monkeypatch.setattr(learning, "run_comparison", compare)
    line_models.high_value_model(spark, folder)
    assert depths == {"decision_tree": learning.MAX_DEPTH, "random_forest": learning.MAX_DEPTH}


def test_retraining_uses_every_kind_of_upload(spark, folder, tmp_path, monkeypatch):
    forest = learning.forest
    monkeypatch.setattr(learning, "forest", lambda trees, depth, weight: forest(2, 3, weight))  # only the data matters here
    for table in ("order_lines", "order_headers", "shoppers"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{folder}/{table}.parquet")
    old = jobs.load_sales(spark, folder).where("userid is not null and city is not null").orderBy("orderdetailid").first()
    # Made-up uploads: the order moves to a new customer, whose record comes with them; the old customer moves.
    files = {"in/orders_1.csv": ["ORDERID;BRANCH_ID;DATE_;USERID;NAMESURNAME;TOTALBASKET",
                                 f"{old.orderid};BR9999;05/01/2020;987654321;Test Person;12,50"],
             "in/customers_1.csv": ["USERID;USERGENDER;USERBIRTHDATE;CITY", "987654321;K;01/02/1990;Testville",
                                    f"{old.userid};E;01/02/1980;Oldtown"]}
    rows = [(i, name, n + 1, line.encode()) for i, (name, lines) in enumerate(files.items())
            for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_id long, file_name string, line_no int, raw binary").write.parquet(
        str(tmp_path / "upload_lines.parquet"))
    table = reports_plan.retrain_on_upload(spark, str(tmp_path)).collect()
    assert {r.model for r in table} == {"random_forest", "logistic_regression"}
    sales = spark.read.parquet(f"{job_dir(spark, 'retrain_on_upload')}/sales")
    moved = sales.where(f"orderid = {old.orderid}").select("branch_id", "userid", "city", "age", "totalbasket").distinct()
    assert [tuple(r) for r in moved.collect()] == [("BR9999", 987654321, "Testville", 34, Decimal("12.50"))]
    assert {r.city for r in sales.where(f"userid = {old.userid}").collect()} <= {"Oldtown"}
    assert sales.count() == jobs.load_sales(spark, folder).count()
