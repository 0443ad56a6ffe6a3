"""Table and feed specifications of the warehouse.

A TableSpec holds the typed schema, the primary key, foreign keys and column
limits of one warehouse table; a FeedSpec says how one landed feed is loaded
into its fact table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Sex labels of the feeds and the fact columns they pivot into.
SEX_TOTAL = "Total"
SEX_MEN = "Homes"
SEX_WOMEN = "Mulleres"
SEX_LABELS = (SEX_TOTAL, SEX_MEN, SEX_WOMEN)

# Marker stored for a count that the feed reports as missing.
NOT_AVAILABLE = -1

# Calendar span used by the warehouse jobs (covers every feed year) and the
# narrower 2002-2025 span that the foreign-key audit checks facts against.
CALENDAR_FIRST_YEAR = 1996
CALENDAR_LAST_YEAR = 2025
AUDIT_CALENDAR_FIRST_YEAR = 2002
AUDIT_CALENDAR_LAST_YEAR = 2025

# Month names, January to December: Spanish, then Galician.
MONTHS_ES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)
MONTHS_GL = (
    "Xaneiro", "Febreiro", "Marzo", "Abril", "Maio", "Xuño",
    "Xullo", "Agosto", "Setembro", "Outubro", "Novembro", "Decembro",
)

# Area code of the region aggregate that every extract repeats.
REGION_AGGREGATE = 15

INT32_MIN = -2147483648
INT32_MAX = 2147483647


@dataclass(frozen=True)
class ForeignKey:
    column: str
    table: str
    ref_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    int_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def by_year(self) -> bool:
        """Facts are stored in a folder per year; dimensions are not."""
        return "id_fecha" in self.key and "id_municipio" in self.key


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DATE_KEY = ForeignKey("id_fecha", "dim_fecha", "id_fecha")
AREA_KEY = ForeignKey("id_municipio", "dim_municipio", "id_municipio")

DIM_FECHA = TableSpec(
    "dim_fecha",
    _schema(("id_fecha", T.DateType()), ("anio", T.IntegerType()), ("mes", T.IntegerType()),
            ("mes_nombre", T.StringType()), ("mes_nombre_gl", T.StringType()),
            ("dia", T.IntegerType()), ("trimestre", T.IntegerType())),
    key=("id_fecha",), not_null=("id_fecha", "anio"),
    max_lengths={"mes_nombre": 20, "mes_nombre_gl": 20},
)
DIM_MES = TableSpec(
    "dim_mes",
    _schema(("id_mes", T.IntegerType()), ("nombre_es", T.StringType()), ("nombre_gl", T.StringType())),
    key=("id_mes",), not_null=("id_mes", "nombre_es", "nombre_gl"),
    max_lengths={"nombre_es": 20, "nombre_gl": 20},
)
DIM_MUNICIPIO = TableSpec(
    "dim_municipio",
    _schema(("id_municipio", T.LongType()), ("nombre", T.StringType())),
    key=("id_municipio",), not_null=("id_municipio", "nombre"), unique=("nombre",),
    max_lengths={"nombre": 100},
)
DIM_GRUPO_EDAD = TableSpec(
    "dim_grupo_edad",
    _schema(("id_grupo_edad", T.LongType()), ("rango", T.StringType())),
    key=("id_grupo_edad",), not_null=("id_grupo_edad", "rango"), unique=("rango",),
    max_lengths={"rango": 20},
)
DIM_LUGAR_NACIMIENTO = TableSpec(
    "dim_lugar_nacimiento",
    _schema(("id_lugar_nacimiento", T.LongType()), ("nombre", T.StringType())),
    key=("id_lugar_nacimiento",), not_null=("id_lugar_nacimiento", "nombre"), unique=("nombre",),
    max_lengths={"nombre": 100},
)


def _fact(name: str, total: str, category: str | None = None, category_dim: str | None = None) -> TableSpec:
    cols: list[tuple[str, T.DataType]] = [("id_fecha", T.DateType()), ("id_municipio", T.LongType())]
    fks = [DATE_KEY, AREA_KEY]
    key = ["id_fecha", "id_municipio"]
    if category:
        cols.append((category, T.LongType()))
        fks.append(ForeignKey(category, category_dim, category))
        key.append(category)
    cols += [(total, T.IntegerType()), ("hombres", T.IntegerType()), ("mujeres", T.IntegerType())]
    return TableSpec(name, _schema(*cols), key=tuple(key), not_null=tuple(key),
                     foreign_keys=tuple(fks), int_columns=(total, "hombres", "mujeres"))


FACT_POBLACION = _fact("fact_poblacion", "poblacion_total")
FACT_NACIMIENTOS = _fact("fact_nacimientos", "nacimientos_total")
FACT_DEFUNCIONES = _fact("fact_defunciones", "defunciones_total")
FACT_POBLACION_EDAD = _fact("fact_poblacion_edad", "poblacion_total", "id_grupo_edad", "dim_grupo_edad")
FACT_POBLACION_LUGAR = _fact("fact_poblacion_lugar", "poblacion_total", "id_lugar_nacimiento",
                             "dim_lugar_nacimiento")

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    DIM_FECHA, DIM_MES, DIM_MUNICIPIO, DIM_GRUPO_EDAD, DIM_LUGAR_NACIMIENTO,
    FACT_POBLACION, FACT_NACIMIENTOS, FACT_DEFUNCIONES, FACT_POBLACION_EDAD, FACT_POBLACION_LUGAR,
)
# Extracts that were withdrawn after loading; every load leaves them out.
WITHDRAWN_EXTRACTS = TableSpec(
    "withdrawn_extracts",
    _schema(("feed", T.StringType()), ("extract_id", T.LongType()), ("extracted_at", T.TimestampType())),
    key=("feed", "extract_id", "extracted_at"),
)

TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}


@dataclass(frozen=True)
class CategorySpec:
    """A category column of a feed and the growing dimension it feeds."""

    feed_column: str
    dim: TableSpec
    id_column: str
    label_column: str
    max_length: int


AGE_CATEGORY = CategorySpec("grupos_de_idade", DIM_GRUPO_EDAD, "id_grupo_edad", "rango", 20)
BIRTHPLACE_CATEGORY = CategorySpec("lugar_de_nacemento", DIM_LUGAR_NACIMIENTO, "id_lugar_nacimiento",
                                   "nombre", 100)


@dataclass(frozen=True)
class FeedSpec:
    """How one landed feed becomes rows of its fact table."""

    name: str
    table: str
    fact: TableSpec
    total_column: str
    min_year: int | None = None
    sentinel: float | None = None
    category: CategorySpec | None = None

    @property
    def measure_columns(self) -> tuple[str, str, str]:
        return (self.total_column, "hombres", "mujeres")

    @property
    def sex_columns(self) -> dict[str, str]:
        return {SEX_TOTAL: self.total_column, SEX_MEN: "hombres", SEX_WOMEN: "mujeres"}


POPULATION = FeedSpec("population", "feed_poboacion", FACT_POBLACION, "poblacion_total")
BIRTHS = FeedSpec("births", "feed_nacementos", FACT_NACIMIENTOS, "nacimientos_total",
                  min_year=2000, sentinel=float(NOT_AVAILABLE))
DEATHS = FeedSpec("deaths", "feed_defuncions", FACT_DEFUNCIONES, "defunciones_total",
                  min_year=2000, sentinel=float(NOT_AVAILABLE))
AGE = FeedSpec("age", "feed_idade", FACT_POBLACION_EDAD, "poblacion_total",
               min_year=2000, sentinel=float(NOT_AVAILABLE), category=AGE_CATEGORY)
BIRTHPLACE = FeedSpec("birthplace", "feed_lugar", FACT_POBLACION_LUGAR, "poblacion_total",
                      min_year=2000, sentinel=float(NOT_AVAILABLE), category=BIRTHPLACE_CATEGORY)

# Load order of a warehouse refresh.
FEEDS: tuple[FeedSpec, ...] = (POPULATION, BIRTHS, DEATHS, AGE, BIRTHPLACE)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}

# Landed feed columns, typed. Columns are always bound by name.
FEED_COLUMNS: dict[str, T.DataType] = {
    "extract_id": T.LongType(),
    "extracted_at": T.TimestampType(),
    "sexo": T.StringType(),
    "codtempo": T.StringType(),
    "tempo": T.IntegerType(),
    "codespazo": T.LongType(),
    "espazo": T.StringType(),
    "daton": T.DoubleType(),
    "datot": T.StringType(),
}


def feed_schema(feed: FeedSpec) -> T.StructType:
    cols = list(FEED_COLUMNS.items())
    if feed.category:
        cols.insert(7, (feed.category.feed_column, T.StringType()))
    return _schema(*cols)
