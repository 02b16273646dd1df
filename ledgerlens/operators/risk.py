"""Miscoding risk: learn from closed invoices which branches, salespeople, product families and
unit conditions tend to carry a wrong over-allowance account, and score open trade lines.

A naive Bayes classifier over one-hot encoded categories (Spark ML): one aggregation pass
trains it, so its cost grows only linearly with the history. It learns from every audited
(trade line, partner) pair of invoiced invoices, whatever their date. Open (pending or
released) pairs are scored; a line's risk is the highest risk among its partners.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import INVOICE_KEY, LINE_KEY

FEATURES = ["branch", "salesperson", "family", "condition"]


def risk_features(pairs: DataFrame) -> DataFrame:
    """Audit pairs with the model's categorical features and the miscoded label."""
    return pairs.select(
        *LINE_KEY,
        "status_code",
        F.col("branch").alias("branch_f"),
        F.coalesce(F.rtrim("salesperson"), F.lit("?")).alias("salesperson_f"),
        F.coalesce(F.substring("sale_cc", 1, 1), F.lit("?")).alias("family"),
        F.coalesce(F.col("unit_condition"), F.lit("?")).alias("condition"),
        (F.col("current_account") != F.col("expected_account")).cast("double").alias("label"),
    )


def _feature_cols() -> list[str]:
    return ["branch_f", "salesperson_f", "family", "condition"]


def fit_risk_model(examples: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    cols = _feature_cols()
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cols], outputCol="features")
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label")
    return Pipeline(stages=[*indexers, encoder, assembler, nb]).fit(examples)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``risk``, the predicted probability of a wrong account."""
    out = model.transform(rows)
    return out.withColumn("risk", vector_to_array("probability")[1])


def holdout_split(examples: DataFrame, test_share: float = 0.2, seed: int = 7):
    """Train and test sets split by invoice, so lines of one deal never straddle the split."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *INVOICE_KEY), F.lit(1000))
    test = bucket < int(test_share * 1000)
    return examples.where(~test), examples.where(test)


def miscoding_risk(history_pairs: DataFrame, open_pairs: DataFrame) -> DataFrame:
    """Per open trade line: its features, risk of miscoding, and whether it is miscoded now."""
    # Fitting passes over the examples several times; materialise them once.
    model = fit_risk_model(risk_features(history_pairs).checkpoint(eager=True))
    scored = score(model, risk_features(open_pairs))
    return scored.groupBy(*LINE_KEY).agg(
        F.max("risk").alias("risk"),
        F.max("label").cast("boolean").alias("miscoded"),
        F.max_by(F.struct("salesperson_f", "family", "condition"), "risk").alias("_f"),
    ).select(
        *LINE_KEY,
        F.col("_f.salesperson_f").alias("salesperson"),
        F.col("_f.family").alias("family"),
        F.col("_f.condition").alias("condition"),
        "risk",
        "miscoded",
    )
