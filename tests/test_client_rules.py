"""Test client and call report rules against hand-computed results. IDs, phone numbers and emails are synthetic."""

from datetime import datetime

from tests.building import make_call, make_line, a_return, make_dimension_rows
from tests.comparing import collect_sorted_rows
from tillmart.functions.codes import ANSWERED, MISSED
from tillmart.plans.calls.returns import calls_before_returns, client_month_activity
from tillmart.plans.calls.service import calls_service_by_hour
from tillmart.plans.calls.yearly import calls_by_status_year
from tillmart.plans.dimensions.history import dim_cliente_history, returns_client_as_of
from tillmart.plans.dimensions.identity import (
    account_identity_groups,
    unmatched_client_suggestions,
)
from tillmart.plans.quality.arrivals import calls_loaded_twice
from tillmart.plans.quality.keys import dimension_duplicate_keys

CALENDAR = [
    {"fecha_clave": 1, "anio": 2024, "mes": 8, "dia_semana": 4, "es_festivo": False},
    {"fecha_clave": 2},
]
ACCOUNT = {"cod_cuenta": "A", "numero_identificacion": "k-1", "telefono": "1"}


def with_date_key(date_key: int, *calls: dict) -> list[dict]:
    return [call | {"atencion_telefonica_fecha_clave": date_key} for call in calls]


def make_client_versions(*versions: tuple) -> list[dict]:
    """Build dimension rows for client K from (name, load timestamp) pairs."""
    clients = make_dimension_rows("cliente", *["K"] * len(versions))
    return [
        client | {"cliente_nombre": name, "fecha_carga": loaded_at}
        for client, (name, loaded_at) in zip(clients, versions)
    ]


def test_counts_by_raw_status_and_excludes_calls_missing_status_or_year(spark, tables):
    statuses = [ANSWERED, ANSWERED, "contestada", "", None]
    calls = with_date_key(
        1, *(make_call(n, None, status) for n, status in enumerate(statuses))
    )
    calls += with_date_key(2, make_call(8, None)) + with_date_key(3, make_call(9, None))
    counts = collect_sorted_rows(
        calls_by_status_year(
            spark, tables(fact_atencion_telefonica=calls, dim_fecha=CALENDAR)
        )
    )
    assert counts == [
        ("", 2024, 1, 4, 0.25),
        (ANSWERED, 2024, 2, 4, 0.5),
        ("contestada", 2024, 1, 4, 0.25),
    ]


def test_wait_metrics_use_only_answered_calls_and_nearest_rank_p90(spark, tables):
    waits = (
        [(ANSWERED, wait) for wait in (-1, None, *range(10))]
        + [(MISSED, 99)] * 3
        + [(None, 99)]
    )
    calls = with_date_key(
        1,
        *(
            make_call(n, "2024-03-10 02:30", status, espera_seg=wait)
            for n, (status, wait) in enumerate(waits)
        ),
    )
    calls += with_date_key(
        1, make_call(20, "2024-03-10 03:00", MISSED)
    ) + with_date_key(2, make_call(21, "2024-03-10 03:00"))
    service_df = calls_service_by_hour(
        spark, tables(fact_atencion_telefonica=calls, dim_fecha=CALENDAR)
    )
    assert collect_sorted_rows(service_df) == [
        (4, False, 2, 16, 0.75, 4.5, 8),
        (4, False, 3, 1, 0, None, None),
    ]


def test_seven_day_lookback_before_return_includes_start_and_excludes_end(
    spark, tables
):
    calls = [
        make_call(1, "2024-07-25 09:59:59.9"),
        make_call(2, "2024-07-25 10:00", MISSED),
        make_call(3, "2024-07-31"),
    ]
    calls += [make_call(4, "2024-08-01 10:00"), make_call(5, "2024-07-31", phone=None)]
    headers = [a_return("D", cod_cuenta="A"), a_return("anonymous")]
    tables_dir = tables(
        vista_documento=headers, cuenta=[ACCOUNT], fact_atencion_telefonica=calls
    )
    counts = collect_sorted_rows(calls_before_returns(spark, tables_dir))
    assert counts == [("D", 2, 1, datetime(2024, 7, 31)), ("anonymous", 0, 0, None)]


def test_joining_return_and_call_facts_does_not_fan_out(spark, tables):
    client_statuses = [
        (1, ANSWERED),
        (1, ANSWERED),
        (1, MISSED),
        (9, MISSED),
        (None, ANSWERED),
    ]
    tables_dir = tables(
        vista_documento=[a_return("D", cod_cuenta="A")],
        vista_documento_detalle=[
            make_line("1", "D"),
            make_line("1", "D"),
            make_line("2", "D", "unknown"),
        ],
        cuenta=[ACCOUNT],
        dim_cliente=make_dimension_rows("cliente", "K"),
        dim_producto=make_dimension_rows("producto", "P"),
        dim_fecha=CALENDAR,
        fact_atencion_telefonica=with_date_key(
            1,
            *(
                make_call(n, None, status, cliente_clave=client_key)
                for n, (client_key, status) in enumerate(client_statuses)
            ),
        ),
    )
    assert collect_sorted_rows(client_month_activity(spark, tables_dir)) == [
        (1, 2024, 8, 1, 22, 3, 2),
        (9, 2024, 8, 0, 0, 1, 0),
    ]


def test_duplicate_calls_reference_lowest_key_using_null_safe_equality(spark, tables):
    calls = [make_call(key, "2024-08-01", None, None) for key in (7, 3, 5)] + [
        make_call(1, "2024-08-01", None, "")
    ]
    calls += [make_call(8, None), make_call(9, None)]
    duplicates = collect_sorted_rows(
        calls_loaded_twice(spark, tables(fact_atencion_telefonica=calls))
    )
    assert duplicates == [(key, 3, datetime(2024, 8, 1), None, None) for key in (5, 7)]


def test_scd2_opens_version_only_on_name_change_and_breaks_ties_by_highest_key(
    spark, tables
):
    versions = [
        ("lost", "2024-01-01"),
        (None, "2024-01-01"),
        (None, "2024-02-01"),
        ("Ana", "2024-03-01"),
        ("x", None),
    ]
    january = datetime(2024, 1, 1)
    march = datetime(2024, 3, 1)
    history = collect_sorted_rows(
        dim_cliente_history(spark, tables(dim_cliente=make_client_versions(*versions)))
    )
    assert history == [
        ("K", 1, 2, None, january, march, False),
        ("K", 2, 4, "Ana", march, None, True),
    ]


def test_as_of_join_uses_latest_client_row_loaded_at_or_before_return(spark, tables):
    clients = make_client_versions(
        *(
            (None, day)
            for day in ("2024-08-01", "2024-08-01", "2024-07-01", "2024-09-01", None)
        )
    )
    return_dates = {"early": "2024-06-01", "on time": "2024-08-01", "undated": None}
    headers = [
        a_return(code, day, cod_cuenta="A") for code, day in return_dates.items()
    ]
    joined_df = returns_client_as_of(
        spark, tables(vista_documento=headers, cuenta=[ACCOUNT], dim_cliente=clients)
    )
    assert collect_sorted_rows(joined_df.drop("fecha_documento")) == [
        ("early", None, 5),
        ("on time", 2, 5),
        ("undated", None, 5),
    ]


def test_suggests_lowest_key_at_edit_distance_one_and_counts_transposition_as_two_edits(
    spark, tables
):
    accounts = [
        {"cod_cuenta": id_number, "numero_identificacion": f"{id_number}-0"}
        for id_number in ("123", "98", "89", "")
    ]
    tables_dir = tables(
        cuenta=accounts,
        dim_cliente=make_dimension_rows("cliente", "1234", "12", "12 ", "193", "89"),
    )
    suggestions = collect_sorted_rows(unmatched_client_suggestions(spark, tables_dir))
    assert suggestions == [("123", "123", 3, "12", 2), ("98", "98", 0, None, None)]


def test_groups_accounts_transitively_but_not_by_placeholders_or_across_identifier_types(
    spark, tables
):
    identifiers = [
        ("7-1", None, None),
        ("7-2", " 5", None),
        (None, "5", "A@mail.example"),
        (None, "000", "a@mail.example"),
    ]
    identifiers += [("5", "000", ""), (None, "7", "")]
    columns = "cod_cuenta", "numero_identificacion", "telefono", "correo"
    accounts = [
        dict(zip(columns, (code, *values)))
        for code, values in zip("abcdef", identifiers)
    ]
    groups = collect_sorted_rows(
        account_identity_groups(spark, tables(cuenta=accounts))
    )
    assert groups == [
        *((code, "a", 4) for code in "abcd"),
        ("e", "e", 1),
        ("f", "f", 1),
    ]


def test_duplicate_key_check_includes_empty_keys_and_ignores_nulls(spark, tables):
    tables_dir = tables(
        dim_producto=make_dimension_rows(
            "producto", "p", " P", "p", "", " ", None, None, "Q"
        )
    )
    duplicates = collect_sorted_rows(dimension_duplicate_keys(spark, tables_dir))
    assert duplicates == [
        ("dim_producto", "", 2, 2, 4, 5),
        ("dim_producto", "P", 3, 2, 1, 3),
    ]
