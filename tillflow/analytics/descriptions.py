"""Extract structured attributes from free-text product descriptions."""

from pyspark.sql import DataFrame

from tillflow.functions import to_columns, all_not_null

# Colour, material and size keywords for a gift and homeware catalogue.
COLOURS = """amber aqua beige black blue brown coral cream gold green grey indigo ivory jade lilac
    lime mint navy ochre olive orange pink plum purple red rose ruby sand silver teal turquoise
    violet white yellow""".split()
MATERIALS = (
    """bamboo brass ceramic copper cork cotton enamel felt glass iron jute leather linen
    marble metal oak pewter pine porcelain silk slate steel tin velvet wicker wood wooden wool
    zinc""".split()
)
SIZES = ["extra large", "giant", "jumbo", "large", "medium", "mini", "small", "tall"]

# Maps each source unit to its normalized unit and conversion factor.
UNIT_CONVERSIONS = {
    "mm": ("cm", 0.1),
    "cm": ("cm", 1),
    "m": ("cm", 100),
    '"': ("cm", 2.54),
    "inch": ("cm", 2.54),
    "ml": ("ml", 1),
    "cl": ("ml", 10),
    "l": ("ml", 1000),
    "g": ("g", 1),
    "kg": ("g", 1000),
}

_START = r"(?<![\p{L}\p{N}-])"
_END = r"(?![\p{L}\p{N}-])"
_PACK_SIZE_PATTERN = rf"{_START}(?:pack|set|box) ?(?:of|/) ?([0-9]{{1,6}}){_END}"
_MEASUREMENT_PATTERN = rf"{_START}([0-9]{{1,9}}(?:\.[0-9]+)?) ?({'|'.join(UNIT_CONVERSIONS)})(?: (?:wide|long|high|tall))?{_END}"
_REMARK_PATTERN = r"\(([^()]*)\)"
_SYMBOL_PATTERN = r"[\p{So}\p{Cf}\uFE0F]"


def _build_keyword_pattern(keywords: list[str]) -> str:
    return f"{_START}({'|'.join(keywords)}){_END}"


def _extract_or_null(pattern: str, group: int = 1) -> str:
    return f"nullif(regexp_extract(text, r'{pattern}', {group}), '')"


def parse_descriptions(raw: DataFrame) -> DataFrame:
    """Return one row per distinct stock code and description, with its parsed attributes.

    ``kind`` is ``product``, ``blank``, or ``note`` (a stock remark, identified by never having
    been sold at a positive price). Only ``product`` rows get a name and attributes, regardless of
    description length. The product name keeps the material but has colour, size, measurement,
    pack size, remarks and symbols removed.
    """
    descriptions = (
        raw.filter(all_not_null("stock_code", "description"))
        .groupBy("stock_code", "description")
        .agg(
            *to_columns(
                "count(*) AS line_count", "count_if(unit_price > 0) > 0 AS was_sold"
            )
        )
    )
    kind_expr = """CASE
        WHEN tidy = '' THEN 'blank'
        WHEN NOT was_sold THEN 'note'
        ELSE 'product'
    END"""
    classified = descriptions.selectExpr(
        "*",
        r"trim(regexp_replace(lower(description), r'[\s\p{Z}]+', ' ')) AS tidy",
        f"{kind_expr} AS kind",
        "if(kind = 'product', tidy, NULL) AS text",
    )

    attribute_pattern = "|".join(
        (
            _PACK_SIZE_PATTERN,
            _MEASUREMENT_PATTERN,
            _REMARK_PATTERN,
            _SYMBOL_PATTERN,
            _build_keyword_pattern(COLOURS),
            _build_keyword_pattern(SIZES),
        )
    )
    name_expr = rf"regexp_replace(regexp_replace(text, r'{attribute_pattern}', ' '), r'[ ,;]+', ' ')"
    unit_map_args = ", ".join(
        f"'{source_unit}', struct('{target_unit}' AS unit, {factor}D AS factor)"
        for source_unit, (target_unit, factor) in UNIT_CONVERSIONS.items()
    )
    conversion_expr = f"try_element_at(map({unit_map_args}), {_extract_or_null(_MEASUREMENT_PATTERN, 2)})"
    return classified.selectExpr(
        "stock_code",
        "description",
        "line_count",
        "kind",
        f"initcap(coalesce(nullif(btrim({name_expr}, ' &-'), ''), text)) AS product_name",
        f"{_extract_or_null(_build_keyword_pattern(COLOURS))} AS colour",
        f"{_extract_or_null(_build_keyword_pattern(MATERIALS))} AS material",
        f"{_extract_or_null(_build_keyword_pattern(SIZES))} AS size",
        f"round(CAST({_extract_or_null(_MEASUREMENT_PATTERN)} AS double) * {conversion_expr}.factor, 2) AS measure",
        f"{conversion_expr}.unit AS measure_unit",
        f"CAST({_extract_or_null(_PACK_SIZE_PATTERN)} AS int) AS pack_size",
        f"{_extract_or_null(_REMARK_PATTERN)} AS remark",
    )
