"""Column specs of the four feeds and the two fact tables.

Each landed feed column has a name (the landed table's column), the raw header it carries in the
agency's ';'-separated yearly files, and a kind that says how it is typed:

``key``      bigint identifier (stored typed in landed tables, parsed by the key rule from text)
``year``     integer year
``text``     label, code or flag, copied unchanged
``instant``  ``dd/MM/yyyy HH:mm:ss`` text, typed by the instant rule
``number``   decimal-comma text, typed by the number rule
``ref``      reference to another feed's key, kept as text when landed, typed by the key rule

Raw headers and output names are Portuguese because they are the published table layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 6)


@dataclass(frozen=True)
class Column:
    name: str
    header: str
    kind: str

    @property
    def landed_type(self) -> T.DataType:
        if self.kind == "key":
            return T.LongType()
        if self.kind == "year":
            return T.IntegerType()
        return T.StringType()

    @property
    def typed_type(self) -> T.DataType:
        if self.kind in ("key", "ref"):
            return T.LongType()
        if self.kind == "year":
            return T.IntegerType()
        if self.kind == "instant":
            return T.TimestampNTZType()
        if self.kind == "number":
            return DECIMAL
        return T.StringType()


@dataclass(frozen=True)
class Feed:
    name: str
    file_suffix: str
    columns: tuple[Column, ...]
    file_position: int = 1

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def headers(self) -> list[str]:
        return [c.header for c in self.columns]

    def columns_of(self, kind: str) -> list[str]:
        return [c.name for c in self.columns if c.kind == kind]

    def landed_names(self) -> list[str]:
        """Columns of the landed table: the feed's columns with ``arquivo`` at its position."""
        names = self.names
        return names[: self.file_position] + ["arquivo"] + names[self.file_position:]

    def landed_schema(self, with_file: bool = True) -> T.StructType:
        types = {c.name: c.landed_type for c in self.columns}
        types["arquivo"] = T.StringType()
        names = self.landed_names() if with_file else self.names
        return T.StructType([T.StructField(n, types[n], True) for n in names])

    def file_regex(self) -> str:
        return "^[0-9]{4}" + self.file_suffix.replace(".", r"\.") + "$"


def _cols(*triples: tuple[str, str, str]) -> tuple[Column, ...]:
    return tuple(Column(n, h, k) for n, h, k in triples)


# Berthing feed: landed column, raw header, kind, in the order of the landed table.
BERTHINGS = Feed(
    "atracacao",
    "Atracacao.txt",
    _cols(
        ("id_atracacao", "IDAtracacao", "key"),
        ("cdtup", "CDTUP", "text"),
        ("id_berco", "IDBerco", "text"),
        ("berco", "Berço", "text"),
        ("porto_atracacao", "Porto Atracação", "text"),
        ("apelido_instalacao_portuaria", "Apelido Instalação Portuária", "text"),
        ("complexo_portuario", "Complexo Portuário", "text"),
        ("tipo_autoridade_portuaria", "Tipo da Autoridade Portuária", "text"),
        ("data_atracacao", "Data Atracação", "instant"),
        ("data_chegada", "Data Chegada", "instant"),
        ("data_desatracacao", "Data Desatracação", "instant"),
        ("data_inicio_operacao", "Data Início Operação", "instant"),
        ("data_termino_operacao", "Data Término Operação", "instant"),
        ("ano", "Ano", "year"),
        ("tipo_operacao", "Tipo de Operação", "text"),
        ("tipo_navegacao_atracacao", "Tipo de Navegação da Atracação", "text"),
        ("nacionalidade_armador", "Nacionalidade do Armador", "text"),
        ("flag_mc_operacao_atracacao", "FlagMCOperacaoAtracacao", "text"),
        ("terminal", "Terminal", "text"),
        ("municipio", "Município", "text"),
        ("uf", "UF", "text"),
        ("sguf", "SGUF", "text"),
        ("regiao_geografica", "Região Geográfica", "text"),
        ("numero_capitania", "Nº da Capitania", "text"),
        ("numero_imo", "Nº do IMO", "text"),
    ),
)

# Berthing-times feed: six durations in hours.
BERTHING_TIMES = Feed(
    "tempos_atracacao",
    "TemposAtracacao.txt",
    _cols(
        ("id_atracacao", "IDAtracacao", "key"),
        ("t_espera_atracacao", "TEsperaAtracacao", "number"),
        ("t_espera_inicio_op", "TEsperaInicioOp", "number"),
        ("t_operacao", "TOperacao", "number"),
        ("t_espera_desatracacao", "TEsperaDesatracacao", "number"),
        ("t_atracado", "TAtracado", "number"),
        ("t_estadia", "TEstadia", "number"),
    ),
)

# Cargo feed: one row per cargo line, referring to its berthing by key text.
CARGO = Feed(
    "carga",
    "Carga.txt",
    _cols(
        ("id_carga", "IDCarga", "key"),
        ("id_atracacao", "IDAtracacao", "ref"),
        ("origem", "Origem", "text"),
        ("destino", "Destino", "text"),
        ("cd_mercadoria", "CDMercadoria", "text"),
        ("tipo_operacao_carga", "Tipo Operação da Carga", "text"),
        ("carga_geral_acondicionamento", "Carga Geral Acondicionamento", "text"),
        ("conteiner_estado", "ConteinerEstado", "text"),
        ("tipo_navegacao", "Tipo Navegação", "text"),
        ("flag_autorizacao", "FlagAutorizacao", "text"),
        ("flag_cabotagem", "FlagCabotagem", "text"),
        ("flag_cabotagem_movimentacao", "FlagCabotagemMovimentacao", "text"),
        ("flag_conteiner_tamanho", "FlagConteinerTamanho", "text"),
        ("flag_longo_curso", "FlagLongoCurso", "text"),
        ("flag_mc_operacao_carga", "FlagMCOperacaoCarga", "text"),
        ("flag_offshore", "FlagOffshore", "text"),
        ("flag_transporte_via_interioir", "FlagTransporteViaInterioir", "text"),
        ("percurso_transporte_vias_interiores", "Percurso Transporte em vias Interiores", "text"),
        ("percurso_transporte_interiores", "Percurso Transporte Interiores", "text"),
        ("st_natureza_carga", "STNaturezaCarga", "text"),
        ("stsh2", "STSH2", "text"),
        ("stsh4", "STSH4", "text"),
        ("natureza_carga", "Natureza da Carga", "text"),
        ("sentido", "Sentido", "text"),
        ("teu", "TEU", "number"),
        ("qt_carga", "QTCarga", "number"),
        ("vl_peso_carga_bruta", "VLPesoCargaBruta", "number"),
    ),
    file_position=2,
)

# Container-item feed: zero or more items per container cargo.
CONTAINER_ITEMS = Feed(
    "carga_conteinerizada",
    "Carga_Conteinerizada.txt",
    _cols(
        ("id_carga", "IDCarga", "key"),
        ("cd_mercadoria_conteinerizada", "CDMercadoriaConteinerizada", "text"),
        ("vl_peso_carga_conteinerizada", "VLPesoCargaConteinerizada", "number"),
    ),
)

FEEDS = (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS)

# Durations of the times feed and the fact columns they become, in order.
DURATIONS = (
    ("t_espera_atracacao", "tempo_espera_atracacao"),
    ("t_espera_inicio_op", "tempo_espera_inicio_operacao"),
    ("t_operacao", "tempo_operacao"),
    ("t_espera_desatracacao", "tempo_espera_desatracacao"),
    ("t_atracado", "tempo_atracado"),
    ("t_estadia", "tempo_estadia"),
)

INSTANTS = tuple(BERTHINGS.columns_of("instant"))

# atracacao_fato, in published column order.
BERTHING_FACT_COLUMNS = (
    "id_atracacao", "cdtup", "id_berco", "berco", "porto_atracacao",
    "apelido_instalacao_portuaria", "complexo_portuario", "tipo_autoridade_portuaria",
    "data_atracacao", "data_chegada", "data_desatracacao", "data_inicio_operacao",
    "data_termino_operacao", "ano_data_inicio_operacao", "mes_data_inicio_operacao",
    "tipo_operacao", "tipo_navegacao_atracao", "nacionalidade_armador",
    "flag_mc_operacao_atracacao", "terminal", "municipio", "uf", "sguf", "regiao_geografica",
    "numero_capitania", "numero_imo", "tempo_espera_atracacao", "tempo_espera_inicio_operacao",
    "tempo_operacao", "tempo_espera_desatracacao", "tempo_atracado", "tempo_estadia",
)

# carga_fato, in published column order; the fourth column is ``berco`` under legacy names.
CARGO_FACT_COLUMNS = (
    "id_carga", "id_atracacao", "origem", "destino", "cd_mercadoria", "tipo_operacao_carga",
    "carga_geral_acondicionamento", "conteiner_estado", "tipo_navegacao", "flag_autorizacao",
    "flag_cabotagem", "flag_cabotagem_movimentacao", "flag_container_tamanho",
    "flag_longo_curso", "flag_mc_operacao_carga", "flag_offshore",
    "flag_transporte_via_interioir", "percurso_transporte_via_interiores",
    "percurso_transporte_interiores", "st_natureza_carga", "stsh2", "stsh4", "natureza_carga",
    "sentido", "teu", "qt_carga", "vl_peso_carga_bruta", "ano_data_inicio_operacao",
    "mes_data_inicio_operacao", "porto_atracacao", "sguf", "peso_liquido_carga",
)

PERIOD_COLUMNS = ("ano_data_inicio_operacao", "mes_data_inicio_operacao")

BERTHING_FACT_TABLE = "atracacao_fato"
CARGO_FACT_TABLE = "carga_fato"


def berthing_fact_schema() -> T.StructType:
    types = {c.name: c.typed_type for c in BERTHINGS.columns}
    types["tipo_navegacao_atracao"] = T.StringType()
    types["ano_data_inicio_operacao"] = T.IntegerType()
    types["mes_data_inicio_operacao"] = T.IntegerType()
    for _, fact_name in DURATIONS:
        types[fact_name] = DECIMAL
    return T.StructType([T.StructField(n, types[n], True) for n in BERTHING_FACT_COLUMNS])


def cargo_fact_schema() -> T.StructType:
    types = {c.name: c.typed_type for c in CARGO.columns}
    types.update(
        flag_container_tamanho=T.StringType(),
        percurso_transporte_via_interiores=T.StringType(),
        ano_data_inicio_operacao=T.IntegerType(),
        mes_data_inicio_operacao=T.IntegerType(),
        porto_atracacao=T.StringType(),
        sguf=T.StringType(),
        peso_liquido_carga=DECIMAL,
    )
    return T.StructType([T.StructField(n, types[n], True) for n in CARGO_FACT_COLUMNS])
