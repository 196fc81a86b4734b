"""Random input tables sampled from small value pools to produce many ties, duplicates, nulls and boundary cases.

Only the keys are clean: they are non-null, and unique wherever the source systems guarantee it. All ID numbers,
names, phone numbers and email addresses are synthetic, as are their data quality issues.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, nan

from tillmart.functions.codes import (
    ANSWERED,
    FIRST_COMPANY_STORE,
    INVOICE_TYPE,
    MISSED,
    RETURN_TYPE,
)

# Month ends, load window boundaries, a daylight-saving gap, and some ordinary days.
EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-02-28 12:00",
        "2023-08-29 12:00",
        "2023-08-31 23:45",
        "2023-12-31 23:30",
        "2024-02-28 23:59:59",
        "2024-02-29 00:00",
        "2024-03-03 02:30",
        "2024-03-10 02:30",
        "2024-07-15 09:00",
        "2024-08-01 00:00",
        "2024-08-31 23:59:59",
        "2024-08-31 23:59:59.5",
    )
]
NEARBY_TIMESTAMPS = [
    ts + timedelta(seconds=s)
    for ts in EDGE_CASE_TIMESTAMPS
    for s in (-1800, 0, 0, 1799, 3599, 86400)
]

DOCUMENT_CODES = [f"D{n}" for n in range(160)]
LINE_CODES = [f"L{n}" for n in range(400)]
ACCOUNT_CODES = [f"A{n}" for n in range(40)]
CONTACT_CODES = [f"C{n}" for n in range(6)]

DOCUMENT_TYPES = [
    RETURN_TYPE,
    RETURN_TYPE,
    f" {RETURN_TYPE.lower()} ",
    INVOICE_TYPE,
    INVOICE_TYPE.lower(),
    "X",
]
EDGE_CASE_DOCUMENT_NUMBERS = [
    "F-007",
    "f-1",
    "F-1\n",
    "-3",
    "F-1-2",
    "G-" + "9" * 18,
    "G-0",
    "",
]
TAX_IDS = [
    "1001-1",
    " 1001 - 2",
    "\xa01002\u2003-0",
    "\t1003\n",
    "ab7-1-2",
    "-9",
    "",
    "100",
    "10011",
    "0101",
    "ñ001",
]
CLIENT_KEYS = [
    "1001",
    "1001",
    " 1001 ",
    "1002",
    "1003",
    "AB7",
    "ab7",
    "",
    "1101",
    "10001",
    "😀001",
]
PRODUCT_CODES = ["PA", "PA", "PA", " pa", "PB", "pb ", "PC", "PD", "PX", ""]
AMOUNTS = ["0", "1", "1", "10", "-2.5", "1.9", "0.0001", "33.3333", "98765432.1234"]
POS_PRODUCT_CODES = (
    ["001"] * 8
    + [f"{n:03d}" for n in range(2, 16)]
    + ["1", " 001", "002 ", "", "Ñ€", "😀"]
)
NAMES = ["Ana", "ana", "Ana ", "Íñigo", ""]


class RandomDataGenerator(random.Random):
    def rows(self, count: int, **choices: Sequence) -> list[dict]:
        """Generate rows by sampling each column from its choices, with occasional nulls."""
        return [
            {
                name: None if self.random() < 0.07 else self.choice(values)
                for name, values in choices.items()
            }
            for _ in range(count)
        ]

    def keyed(self, key_column: str, keys: Sequence, **choices: Sequence) -> list[dict]:
        return [
            {key_column: value} | row
            for value, row in zip(keys, self.rows(len(keys), **choices))
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    tables = (
        _documents(rng)
        | _generate_account_tables(rng)
        | _generate_warehouse_tables(rng)
        | _generate_pos_tables(rng)
    )
    return tables | {
        "vista_documento_posterior": _mutate_headers(rng, tables["vista_documento"])
    }


def _mutate_headers(rng: RandomDataGenerator, headers: list[dict]) -> list[dict]:
    """Build a later snapshot with deletes, inserts and updates. Updates copy one or two values from other headers."""
    snapshot = rng.sample(headers, 140) + [
        header | {"cod_documento": f"d{n}"} for n, header in enumerate(headers[:5])
    ]
    _, *value_columns = headers[0]
    updates = (
        {
            name: rng.choice(headers)[name]
            for name in rng.sample(value_columns, rng.randrange(3))
        }
        for _ in snapshot
    )
    return [header | update for header, update in zip(snapshot, updates)]


def _documents(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    headers = rng.keyed(
        "cod_documento",
        DOCUMENT_CODES,
        cod_documento_tipo=DOCUMENT_TYPES,
        cod_almacen=[FIRST_COMPANY_STORE, f"{FIRST_COMPANY_STORE.lower()} ", "S2"],
        estado=range(7),
        forma_pago=range(4),
        cod_cuenta=["A0"] * 25 + ACCOUNT_CODES + ["gone"],
        cod_responsable=["C0"] * 4 + CONTACT_CODES + [f"gone{n}" for n in range(9)],
        prefijo_numero=[f"F-{n}" for n in range(60)] + EDGE_CASE_DOCUMENT_NUMBERS,
        fecha_documento=EDGE_CASE_TIMESTAMPS,
        cod_documento_origen=DOCUMENT_CODES + ["gone"] * 8,
        observaciones=["", "  ", "\t", "😀😀", 'two\n"lines"'],
    )
    headers = [
        header | {"fecha_registro": rng.choice(EDGE_CASE_TIMESTAMPS)}
        for header in headers
    ]
    lines = rng.keyed(
        "cod_documento_detalle",
        LINE_CODES,
        cod_producto=PRODUCT_CODES,
        cantidad=AMOUNTS,
        orden=range(3),
        costo=AMOUNTS,
        precio_lista_unidad=AMOUNTS,
        descuento_unidad=AMOUNTS,
        precio_bruto_unidad=AMOUNTS,
        iva_unidad=AMOUNTS,
        impuesto_unidad=AMOUNTS,
    )
    lines = rng.with_copies(
        [
            line | {"cod_documento": rng.choice(DOCUMENT_CODES + ["gone"])}
            for line in lines
        ]
    )
    lines += lines[:15] * 20
    taxed_line_codes = rng.choices(LINE_CODES + ["gone"], k=400) + LINE_CODES[:12] * 20
    taxes = rng.keyed(
        "cod_documento_detalle",
        taxed_line_codes,
        tarifa=["0", "0.19", "0.19", "0.1", "0.3", "-1"],
    )
    return {
        "vista_documento": headers,
        "vista_documento_detalle": lines,
        "documento_detalle_impuesto": taxes,
    }


def _generate_account_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    accounts = rng.keyed(
        "cod_cuenta",
        ACCOUNT_CODES,
        numero_identificacion=TAX_IDS + [f"{n}-5" for n in range(1000, 1010)],
        nombre=NAMES,
        telefono=["1", "1", " 1", "000", " 0 ", ""] * 3
        + [str(n) for n in range(2, 40)],
        correo=["", " "] * 12 + ["a@mail.example", " A@MAIL.example", "1"],
        fecha_modificacion=EDGE_CASE_TIMESTAMPS[:3],
    )
    contacts = rng.keyed(
        "cod_contacto",
        CONTACT_CODES,
        numero_identificacion=["E1", "e1 ", "E2", "E9", ""],
        nombre=NAMES,
    )
    return {"cuenta": accounts, "contacto": contacts}


def _generate_warehouse_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    employees = rng.keyed(
        "empleado_clave", range(7), empleado_clave_alterna=["E1", " e1", "E2", "", None]
    )
    clients = rng.keyed(
        "cliente_clave",
        range(-5, 95),
        cliente_clave_alterna=CLIENT_KEYS,
        cliente_nombre=NAMES[:2],
        fecha_carga=NEARBY_TIMESTAMPS,
    )
    products = rng.keyed(
        "producto_clave",
        range(9),
        producto_clave_alterna=["PA", "pa ", "PB", "PC", "", None],
    )
    days = rng.keyed(
        "fecha_clave",
        range(14),
        anio=[2023, 2024],
        mes=[2, 3, 8],
        dia_semana=[1, 7],
        es_festivo=[True, False],
    )
    calls = rng.rows(
        400,
        atencion_telefonica_fecha_clave=range(15),
        atencion_telefonica_estado=[ANSWERED, MISSED] * 3
        + ["contestada", f"{MISSED} ", "Buzón", ""],
        inicio=NEARBY_TIMESTAMPS,
        telefono=["1"] * 20 + [" 1", ""] + [str(n) for n in range(2, 20)],
        cliente_clave=range(8),
        espera_seg=[-1, 0, 0, *range(40)],
        duracion_seg=[-5, 0, 1, 900, 1800, 200_000],
    )
    calls = [
        call | {"atencion_telefonica_clave": n**5 - 1000}
        for n, call in enumerate(rng.with_copies(calls))
    ]
    dimensions = {
        "dim_empleado": employees,
        "dim_cliente": clients,
        "dim_producto": products,
        "dim_fecha": days,
    }
    return dimensions | {"fact_atencion_telefonica": calls}


def _generate_pos_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    sales = rng.rows(
        900,
        cod_produc=POS_PRODUCT_CODES,
        cantidad=[1.0, 2.0, 3.0, 0.125] * 3
        + [0.0, -0.0, -1.0, 1.0005, 123456789012.5, nan, inf],
        valorbase=[10.0, 20.0, 30.0, 12.5] * 3
        + [0.0, -40.0, 0.005, 1.005, 900.0, nan, -inf],
        tiquete=range(70),
        renglon=range(3),
        caja=["K1", "K1 "],
        fecha=EDGE_CASE_TIMESTAMPS,
        _nullflags=[b"\0", b"\6"],
    )
    sales = rng.with_copies(sales)
    products = rng.rows(
        30,
        cod_produc=POS_PRODUCT_CODES[6:],
        descripcio=["Café", "Café ", " Té", "", "€ 😀", "x" * 300],
        esgratuito=[False, False, False, True],
        venta1=[0.0, -0.0, 5.0, 7.505, 9.0, 1e13, nan, inf],
        grupo=["G1", "G2", ""],
    )
    return {"venta01": sales, "producto": rng.with_copies(products)}
