"""Feature preparation: transform a raw table into ``label`` and ``features`` columns."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode_outer

from tabpodium.concurrency import run_concurrently
from tabpodium.functions.bit_fields import pack_bit_fields
from tabpodium.functions.cleaning import INT_MAX, INT_MIN, saturating_cast
from tabpodium.functions.codegen import add_codegen_barrier
from tabpodium.functions.kinds import (
    input_kind,
    is_floating,
    is_text,
    is_integral_after_cleaning,
)
from tabpodium.functions.quoting import (
    alias_expressions,
    array,
    literal,
    quoted,
    struct,
    text_array,
)
from tabpodium.functions.vectors import feature_array
from tabpodium.operators.profiling import cleaned_numeric_exprs, compute_value_ranges
from tabpodium.operators.skew import Treatment, fit_treatments, build_treatment_table
from tabpodium.operators.vocabulary import Vocabulary
from tabpodium.sources import files
from tabpodium.sources.tables import small_table

log = logging.getLogger(__name__)

# Suffix for the feature name of an indexed string column.
INDEX_SUFFIX = "_num"


@dataclass(frozen=True)
class Recipe:
    """Configuration for the target column and feature preprocessing.

    ``inputs`` defaults to all columns except ``target`` and ``ids``. ID columns pass through
    unchanged. ``treat_skew`` clips and transforms skewed numeric columns, using exact percentiles
    unless ``bounds_error`` is set. ``scale`` min-max scales every input to [0, 1], and
    ``keep_fractions`` prevents doubles from being truncated to integers. With scaling disabled,
    ``text_as_categories`` lets trees split string inputs as unordered categories rather than only
    by frequency rank. Each category then needs a bin in every node, so this option is best suited
    to low-cardinality inputs.
    """

    target: str
    ids: Sequence[str] = ()
    inputs: Sequence[str] | None = None
    treat_skew: bool = False
    scale: bool = True
    keep_fractions: bool = False
    bounds_error: float | None = None
    text_as_categories: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "ids", tuple(self.ids))
        if self.text_as_categories and self.scale:
            raise ValueError(
                "text can only be split as categories if the inputs are not scaled"
            )
        if self.inputs is not None:
            object.__setattr__(self, "inputs", tuple(sorted(set(self.inputs))))
            if self.target in self.inputs:
                raise ValueError(f"the target {self.target} cannot be an input too")

    def without(self, excluded: Sequence[str], df: DataFrame) -> Recipe:
        """Return a recipe with the ``excluded`` columns removed from its inputs."""
        if not excluded:
            return self
        _require_columns(df, excluded)
        return replace(self, inputs=set(self.select_inputs(df).columns) - set(excluded))

    def select_inputs(self, df: DataFrame) -> DataFrame:
        """Select the input columns, dropping those with unsupported types with a warning."""
        names = self.inputs
        if names is None:
            names = [
                name for name in df.columns if name not in (self.target, *self.ids)
            ]
        _require_columns(df, [self.target, *self.ids, *names])
        unsupported = [
            name for name in names if input_kind(df.schema[name]) == "unusable"
        ]
        if unsupported:
            log.warning(
                "left out, being neither text nor numbers: %s", ", ".join(unsupported)
            )
        if len(unsupported) == len(names):
            raise ValueError("there is no text or numeric column to learn from")
        return df.selectExpr(
            *(quoted(name) for name in names if name not in unsupported)
        )


@dataclass(frozen=True)
class FeatureSlot:
    """A slot in the feature vector, with its value range before skew treatment."""

    column: str
    is_text: bool
    min_value: float | None
    max_value: float | None
    treatment: Treatment = Treatment()

    @property
    def feature(self) -> str:
        """The feature name used in reports."""
        return self.column + INDEX_SUFFIX if self.is_text else self.column

    @property
    def can_be_negative(self) -> bool:
        """Whether any fitted value is negative after skew treatment and before scaling."""
        if self.treatment.changes_values:
            return self.treatment.kind == "log" and self.treatment.lower_bound < 0
        return (self.min_value or 0) < 0

    def value(self, input_expr: str, *, scale: bool, clamp: bool) -> str:
        """Build the feature's SQL expression from a cleaned numeric value or category index.

        Scaling maps the fitted range to [0, 1] and constant columns to 0.5. Set ``clamp`` if
        values may fall outside the fitted range.
        """
        treated_expr = self.treatment.apply(input_expr)
        if not scale:
            return treated_expr
        low, high = self.min_value, self.max_value
        if self.treatment.changes_values:
            low = self.treatment.lower_bound
            high = self.treatment.upper_bound
        if low == high:
            return "0.5D"
        low = self.treatment.apply(literal(low))
        high = self.treatment.apply(literal(high))
        scaled_expr = f"({treated_expr} - {low}) / ({high} - {low})"
        if clamp:
            scaled_expr = f"least(greatest({scaled_expr}, 0D), 1D)"
        return f"if({low} = {high}, 0.5D, {scaled_expr})"


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessing pipeline that can be applied to training data or new data.

    Numeric slots precede string slots and each group is sorted by feature name, so the layout
    is independent of the input column order.
    """

    recipe: Recipe
    slots: Sequence[FeatureSlot]
    column_types: Mapping[str, str]
    vocabulary: Vocabulary
    folder: str

    @classmethod
    def fit(cls, df: DataFrame, recipe: Recipe, folder: str) -> Preparation:
        """Fit category indexes, value ranges and skew treatments, and save them to ``folder``."""
        spark = df.sparkSession
        inputs_df = recipe.select_inputs(df)
        string_cols = [field.name for field in inputs_df.schema if is_text(field)]
        numeric_exprs = cleaned_numeric_exprs(inputs_df, recipe.keep_fractions)
        categorical_df = df.selectExpr(*map(quoted, [recipe.target, *string_cols]))
        skew_candidates = numeric_exprs if recipe.treat_skew else {}
        vocabulary, ranges, treatments = run_concurrently(
            spark,
            lambda: Vocabulary.fit(categorical_df, f"{folder}/vocabulary"),
            lambda: compute_value_ranges(inputs_df, numeric_exprs),
            lambda: fit_treatments(inputs_df, skew_candidates, recipe.bounds_error),
        )
        slots = [
            FeatureSlot(n, False, *ranges[n], treatments.get(n, Treatment()))
            for n in numeric_exprs
        ]
        for name in string_cols:
            size = vocabulary.sizes[name]
            slots.append(
                FeatureSlot(name, True, *((0.0, size - 1.0) if size else (None, None)))
            )
        slots.sort(key=lambda slot: (slot.is_text, slot.feature))
        preparation = cls(
            recipe,
            slots,
            dict(categorical_df.dtypes + inputs_df.dtypes),
            vocabulary,
            folder,
        )
        preparation._warn_of_negatives()
        preparation._publish(folder)
        return preparation

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preparation:
        """Load a preparation saved by ``fit``."""
        metadata = files.read_document(spark, f"{folder}/preparation.json")
        slots = [
            FeatureSlot(**{**s, "treatment": Treatment(**s["treatment"])})
            for s in metadata["slots"]
        ]
        vocabulary = Vocabulary.load(spark, f"{folder}/vocabulary")
        return cls(
            Recipe(**metadata["recipe"]),
            slots,
            metadata["column_types"],
            vocabulary,
            folder,
        )

    def save(self, folder: str) -> None:
        """Copy the preparation to ``folder`` unless it is already stored there."""
        if folder != self.folder:
            self.vocabulary.save(f"{folder}/vocabulary")
            self._publish(folder)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the stored vocabulary."""
        return self.vocabulary.placed.sparkSession

    @property
    def features(self) -> list[str]:
        """The feature names, in vector order."""
        return [slot.feature for slot in self.slots]

    @property
    def classes(self) -> int:
        """The number of target classes."""
        return self.vocabulary.sizes[self.recipe.target]

    @property
    def class_table(self) -> DataFrame:
        """A lookup table from ``class_value`` to ``label``, where 0 is the most frequent class."""
        entries_df = self.vocabulary.entries.filter(
            col("column_name") == self.recipe.target
        )
        return entries_df.selectExpr(
            "double(category_index) AS label", "category AS class_value"
        )

    @property
    def has_negative_features(self) -> bool:
        """Whether any feature vector in the fitted data contains a negative value."""
        return not self.recipe.scale and any(
            slot.can_be_negative for slot in self.slots
        )

    def transform(
        self,
        df: DataFrame,
        passthrough: Sequence[str] | None = None,
        *,
        as_fitted: bool = False,
    ) -> DataFrame:
        """Return the ``passthrough`` columns (the IDs by default), ``label`` and ``features``.

        ``features`` is an array of doubles; use ``for_mllib`` to convert it to an MLlib vector.
        ``label`` is omitted if the target column is absent. Unseen classes get the index after
        the last known label. Set ``as_fitted`` only if ``df`` is the data passed to ``fit``.
        """
        passthrough = self.recipe.ids if passthrough is None else passthrough
        if conflicts := [
            name for name in passthrough if name.lower() in ("label", "features")
        ]:
            raise ValueError(
                f"rename the carried columns {conflicts}: the result needs their names"
            )
        target_cols = [self.recipe.target] if self.recipe.target in df.columns else []
        typed_df = self._with_fitted_types(
            df, [*target_cols, *(s.column for s in self.slots)], passthrough
        )
        numeric_exprs = cleaned_numeric_exprs(typed_df, self.recipe.keep_fractions)
        slot_expr = partial(
            FeatureSlot.value, scale=self.recipe.scale, clamp=not as_fitted
        )
        string_slots = {slot.column: slot for slot in self.slots if slot.is_text}
        numeric_slots = [slot for slot in self.slots if not slot.is_text]
        if as_fitted and self.vocabulary.has_wide_columns:
            # Bit-pack integers by their ranges to reduce shuffle size during string encoding.
            packed, unpack_exprs = pack_bit_fields(
                self._whole_numbers(typed_df, numeric_exprs), "_numbers"
            )
            remaining = {
                s.column: numeric_exprs[s.column]
                for s in numeric_slots
                if s.column not in unpack_exprs
            }
            payload = packed | remaining
            numeric_features = array(
                slot_expr(s, unpack_exprs.get(s.column, quoted(s.column)))
                for s in numeric_slots
            )
        else:
            # Compute numeric features first so they go through the vocabulary joins as one column.
            payload = {
                "_numbers": array(
                    slot_expr(slot, numeric_exprs[slot.column])
                    for slot in numeric_slots
                )
            }
            numeric_features = "_numbers"
        categorical_cols = map(quoted, [*target_cols, *string_slots])
        projected_df = add_codegen_barrier(
            typed_df.selectExpr(
                "_carried", *alias_expressions(payload), *categorical_cols
            )
        )
        string_features = array(
            slot_expr(slot, quoted(name)) for name, slot in string_slots.items()
        )
        # This metadata saves MLlib from scanning for the vector size and class count, and preserves
        # classes that are missing from a fold. MLlib requires at least two classes.
        features_metadata = {
            "ml_attr": {"num_attrs": len(self.slots), "attrs": self._slot_attributes()}
        }
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(self.classes, 2)}
        }
        return self.vocabulary.encode(projected_df, as_fitted=as_fitted).select(
            "_carried.*",
            *(
                expr(quoted(name)).alias("label", metadata=label_metadata)
                for name in target_cols
            ),
            expr(f"{numeric_features} || {string_features}").alias(
                "features", metadata=features_metadata
            ),
        )

    @contextmanager
    def narrowed_to(self, df: DataFrame) -> Iterator[Preparation]:
        """Yield a preparation limited to the inputs in ``df``, valid only within the context."""
        typed_df = self._with_fitted_types(df, [slot.column for slot in self.slots], [])
        with self.vocabulary.narrowed_to(typed_df) as vocabulary:
            yield replace(self, vocabulary=vocabulary)

    def with_class_text(
        self, df: DataFrame, label_col: str, output_col: str
    ) -> DataFrame:
        """Decode a label or prediction column into class values in ``output_col``.

        With more than a few classes this uses a join, which Spark plans from the measured size
        of the class table.
        """
        class_values = self.vocabulary.listed.get(self.recipe.target)
        if class_values is not None:
            return df.withColumn(
                output_col, expr(f"get({text_array(class_values)}, int({label_col}))")
            )
        classes_df = self.class_table.toDF("_label", output_col)
        return df.join(classes_df, expr(f"{label_col} = _label"), "left").drop("_label")

    def feature_values(self, prepared_df: DataFrame) -> DataFrame:
        """Explode the features into long format: ``slot``, ``feature`` and ``feature_value``."""
        exploded = posexplode_outer(feature_array(prepared_df)).alias(
            "slot", "feature_value"
        )
        return (
            prepared_df.select("*", exploded)
            .drop("features")
            .withColumn("feature", expr(f"{literal(self.features)}[slot]"))
        )

    def layout(self) -> DataFrame:
        """Return the slots in order, with the vector size and the range of each cleaned input."""
        return small_table(
            self.spark,
            [
                (
                    index,
                    slot.feature,
                    slot.column,
                    len(self.slots),
                    slot.min_value,
                    slot.max_value,
                )
                for index, slot in enumerate(self.slots)
            ],
            "slot int, feature string, column_name string, width int, "
            "min_value double, max_value double",
        )

    def treatments(self) -> DataFrame:
        """Return the skewed inputs and their treatments: ``log``, ``exp`` or ``skipped``."""
        skewed = {
            s.column: s.treatment for s in self.slots if s.treatment.kind != "none"
        }
        return build_treatment_table(self.spark, skewed)

    def _whole_numbers(
        self, typed_df: DataFrame, exprs: Mapping[str, str]
    ) -> dict[str, tuple]:
        """Return (expression, min, max) for each input whose fitted values are 32-bit integers."""
        integral_cols = {
            field.name
            for field in typed_df.schema
            if is_integral_after_cleaning(field)
            and not (self.recipe.keep_fractions and is_floating(field))
        }
        return {
            slot.column: (exprs[slot.column], int(slot.min_value), int(slot.max_value))
            for slot in self.slots
            if slot.column in integral_cols
            and INT_MIN <= slot.min_value
            and slot.max_value <= INT_MAX
        }

    def _slot_attributes(self) -> dict[str, list[dict]]:
        """Build MLlib attribute metadata that marks each slot as numeric or nominal."""
        attributes = defaultdict(list)
        for index, slot in enumerate(self.slots):
            attribute = {"idx": index, "name": slot.feature}
            cardinality = 0
            if slot.is_text and self.recipe.text_as_categories:
                cardinality = self.vocabulary.sizes[slot.column]
            if cardinality > 1:
                attributes["nominal"].append({**attribute, "num_vals": cardinality})
            else:
                attributes["numeric"].append(attribute)
        return attributes

    def _with_fitted_types(
        self, df: DataFrame, columns: Sequence[str], passthrough: Sequence[str]
    ) -> DataFrame:
        """Cast ``columns`` to their fitted types and nest the ``passthrough`` columns in a struct.

        Cleaning is type-dependent, and new data may have been read with a different schema.
        """
        _require_columns(df, [*columns, *passthrough])
        casts = {
            name: saturating_cast(df.schema[name], self.column_types[name])
            for name in columns
        }
        passthrough_struct = struct({name: quoted(name) for name in passthrough})
        return df.selectExpr(
            *alias_expressions({"_carried": passthrough_struct, **casts})
        )

    def _warn_of_negatives(self) -> None:
        negative_cols = [
            slot.column for slot in self.slots if (slot.min_value or 0) < 0
        ]
        if negative_cols:
            outcome = (
                "is ruled out"
                if self.has_negative_features
                else "can only use them rescaled"
            )
            log.warning(
                "negative values in %s: naive Bayes %s",
                ", ".join(negative_cols),
                outcome,
            )

    def _publish(self, folder: str) -> None:
        metadata = {
            "recipe": asdict(self.recipe),
            "slots": [asdict(slot) for slot in self.slots],
            "column_types": dict(self.column_types),
        }
        files.publish_document(self.spark, f"{folder}/preparation.json", metadata)


def _require_columns(df: DataFrame, names: Sequence[str]) -> None:
    if missing := sorted(set(names) - set(df.columns)):
        raise ValueError(f"the table lacks the columns {missing}")
