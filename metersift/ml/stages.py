"""Custom Spark ML pipeline stages. State is stored in Params so that it is saved with the pipeline."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metersift.functions.sql import alias_expressions, double, quote, with_columns
from metersift.ml.categories import learn_categories
from metersift.ml.columns import sanitize
from metersift.ml.scaling import estimate_quartiles, quartiles
from metersift.runtime import create_small_dataframe


class _Stage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept Params as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _value(self, param: Param):
        return self.getOrDefault(param) if self.isDefined(param) else None


class Sanitizer(_Stage, Transformer):
    """Applies :func:`metersift.ml.columns.sanitize` so that rows with invalid values can still be scored."""

    maxMagnitude = Param(Params._dummy(), "maxMagnitude", "Larger magnitudes become 0")
    singlePrecision = Param(
        Params._dummy(), "singlePrecision", "Whether values are rounded to 24 bits"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        max_magnitude = self._value(self.maxMagnitude)
        single_precision = bool(self._value(self.singlePrecision))
        return sanitize(dataset, self.getInputCols(), max_magnitude, single_precision)


class Renamer(_Stage, HasOutputCols, Transformer):
    """Aliases input columns to MLlib-safe names and drops columns that would collide with pipeline outputs.

    Missing input columns are filled with null.
    """

    reserved = Param(Params._dummy(), "reserved", "The columns that later stages add")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_exprs = {
            alias: quote(name) if name in dataset.columns else "string(NULL)"
            for name, alias in zip(
                self.getInputCols(), self.getOutputCols(), strict=True
            )
        }
        reserved_cols = {*input_exprs, *self.getOrDefault(self.reserved)}
        passthrough_cols = [
            quote(name) for name in dataset.columns if name.lower() not in reserved_cols
        ]
        return dataset.selectExpr(*passthrough_cols, *alias_expressions(input_exprs))


class CategoryIndexer(_Stage, Estimator):
    """Learns a category-to-index mapping for each string column.

    Unlike ``StringIndexer``, it breaks ties by code point, and its output can be one-hot encoded even when a
    category is the empty string or a column has no non-null values.
    """

    def _fit(self, dataset: DataFrame) -> "CategoryIndexerModel":
        columns = self.getInputCols()
        return CategoryIndexerModel(
            inputCols=columns, categories=learn_categories(dataset, columns)
        )


class CategoryIndexerModel(_Stage, Model):
    """Adds ``x_index`` for each column ``x``. Null and unseen values map to the index after the last category."""

    categories = Param(
        Params._dummy(), "categories", "Each column's categories, in index order"
    )

    def getCategories(self) -> dict[str, list[str]]:
        """Return each column's categories in index order."""
        return self.getOrDefault(self.categories)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, categories in self.getCategories().items():
            category_col = quote(f"{name}_category")
            index_col = quote(f"{name}_index")
            # The category count was checked during collection, so the lookup table is safe to broadcast.
            lookup_df = create_small_dataframe(
                dataset.sparkSession,
                enumerate(categories),
                f"{index_col} int, {category_col} string",
            )
            joined_df = dataset.join(
                F.broadcast(lookup_df),
                F.expr(f"string({quote(name)}) = {category_col}"),
                "left",
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(categories) + 1}}
            index_expr = F.expr(f"coalesce({index_col}, {len(categories)})").alias(
                f"{name}_index", metadata=metadata
            )
            dataset = joined_df.select(*map(quote, dataset.columns), index_expr)
        return dataset


class QuartileScaler(_Stage, Estimator):
    """Computes each column's median and interquartile range (IQR).

    Unlike ``RobustScaler``, it interpolates exact quantiles and does not zero out a column whose IQR is 0.
    """

    approximate = Param(
        Params._dummy(),
        "approximate",
        "Whether to estimate the quartiles from sketches",
    )

    def _fit(self, dataset: DataFrame) -> "QuartileScalerModel":
        columns = self.getInputCols()
        compute_quartiles = (
            estimate_quartiles if self._value(self.approximate) else quartiles
        )
        stats = {
            row.feature: [row.q50, row.divisor]
            for row in compute_quartiles(dataset, columns).collect()
        }
        return QuartileScalerModel(
            inputCols=columns,
            scales={name: stats.get(name, [None, None]) for name in columns},
        )


class QuartileScalerModel(_Stage, Model):
    """Centres each column on its median and scales it by its IQR, replacing the original column."""

    scales = Param(Params._dummy(), "scales", "Each column's median and divisor")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"({quote(name)} - {double(median)}) / {double(divisor)}"
            for name, (median, divisor) in self.getOrDefault(self.scales).items()
        }
        return with_columns(dataset, scaled_exprs)
