"""Preprocessing pipelines that build the ``features`` vector column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from metersift.ml.columns import MAX_MAGNITUDE, categorical_features, numeric_features
from metersift.ml.stages import CategoryIndexer, QuartileScalerModel, Renamer, Sanitizer


@dataclass(frozen=True)
class Preprocessor:
    """Fitted pipeline stages and the feature name for each position in their output vector."""

    stages: list[Transformer]
    positions: list[str]

    @property
    def inputs(self) -> list[str]:
        """The pipeline's input column names."""
        return self.stages[0].getInputCols()

    def pipeline(self) -> PipelineModel:
        """Return the stages as a ``PipelineModel`` that can be saved."""
        return PipelineModel(self.stages)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        return self.pipeline().transform(df)


def build_numeric_preprocessor(
    columns: Sequence[str],
    single_precision: bool = False,
    scaler: QuartileScalerModel | None = None,
) -> Preprocessor:
    """Build a preprocessor that sanitizes ``columns``, optionally scales them, and assembles them into a vector."""
    columns = list(columns)
    sanitizer = Sanitizer(inputCols=columns, singlePrecision=single_precision)
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    return Preprocessor([sanitizer, *([scaler] if scaler else []), assembler], columns)


def internal_column_name(index: int) -> str:
    """Return the internal name of the input column at ``index``. Categorical features are numbered first."""
    return f"_input_{index}"


def fit_table_preprocessor(
    df: DataFrame, keys: Sequence[str], standardize: bool = True
) -> Preprocessor:
    """Fit a preprocessor for an arbitrary schema, with one-hot encoded features first and numeric features after.

    A categorical feature whose :func:`internal_column_name` is ``x`` gets the intermediate columns ``x_index``
    and ``x_encoded``, a one-hot vector whose last position represents null and unseen values.
    """
    categorical_cols = categorical_features(df, keys)
    numeric_cols = numeric_features(df, keys)
    if not categorical_cols and not numeric_cols:
        raise ValueError("The table has no numeric or categorical column to learn from")
    aliases = [
        internal_column_name(index)
        for index in range(len(categorical_cols) + len(numeric_cols))
    ]
    categorical_aliases = aliases[: len(categorical_cols)]
    numeric_aliases = aliases[len(categorical_cols) :]
    index_cols, encoded_cols = (
        [f"{name}_{suffix}" for name in categorical_aliases]
        for suffix in ("index", "encoded")
    )
    reserved_cols = [*index_cols, *encoded_cols, "_raw", "features"]
    renamer = Renamer(
        inputCols=[*categorical_cols, *numeric_cols],
        outputCols=aliases,
        reserved=reserved_cols,
    )
    indexer = CategoryIndexer(inputCols=categorical_aliases).fit(renamer.transform(df))

    stages = [renamer, Sanitizer(inputCols=numeric_aliases, maxMagnitude=MAX_MAGNITUDE)]
    if categorical_cols:
        stages += [
            indexer,
            OneHotEncoder(
                inputCols=index_cols, outputCols=encoded_cols, dropLast=False
            ),
        ]
    stages.append(
        VectorAssembler(
            inputCols=[*encoded_cols, *numeric_aliases],
            outputCol="_raw" if standardize else "features",
        )
    )
    if standardize:
        stages.append(
            StandardScaler(
                inputCol="_raw", outputCol="features", withMean=True, withStd=True
            )
        )
        if df.isEmpty():
            # MLlib cannot fit on empty input. A dummy row also leaves standard deviations undefined, giving zeros.
            df = df.sparkSession.range(1).select()
    one_hot_names = [
        feature_name
        for name, categories in zip(
            categorical_cols, indexer.getCategories().values(), strict=True
        )
        for feature_name in [
            *(f"{name}={category}" for category in categories),
            f"{name} (other)",
        ]
    ]
    return Preprocessor(
        Pipeline(stages=stages).fit(df).stages, [*one_hot_names, *numeric_cols]
    )
