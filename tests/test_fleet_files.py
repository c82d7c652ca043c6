"""CSV files with odd values and broken lines."""

from skyledger.plans.fleet_files import load_fleet_files
from skyledger.plans.storage import read_table

LOOKUP = (
    "AIRCRAFTREGISTRATION,MODEL,MANUFACTURER\r\n"
    'QK-AAA,7100,"Nor,rfalk "\r\n'
    'QK-BBB,"a ""b""\r\nc\nd",\r\n'
    'QK-CCC,""\r\n'
    '"QK,DDD","1\r\n2",x,y\r\n'
    "QK-EEE,,\r\n"
    "QK-AAA,7100,\"Nor,rfalk \"\r\n"
)
SERIALS = "aircraft_reg_code,manufacturer_serial_number,aircraft_model,manufacturer\r\n" "QK-AAA,msn  1 ,7100,M\r\nQK-AAA,msn 1,7100\r\n"
MASTER = "manufacturer_serial_number,aircraft_model\r\nMSN 1,7100\r\nMSN 2\r\nMSN 3,7100,extra,more\r\n"


def test_values_survive_and_broken_lines_are_set_aside(spark, scratch, tmp_path):
    for name, text in {"lookup.csv": LOOKUP, "serials.csv": SERIALS, "m.csv": MASTER, "none.csv": MASTER[:43]}.items():
        (tmp_path / name).write_bytes(text.encode())
    at = lambda name: f"{tmp_path}/{name}"
    found = load_fleet_files(spark, at("lookup.csv"), at("serials.csv"), {"m.csv": at("m.csv"), "none.csv": at("none.csv")}, scratch)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("lookup", "accepted", "QK-AAA", None, "7100", "Nor,rfalk "),
        ("lookup", "accepted", "QK-AAA", None, "7100", "Nor,rfalk "),
        ("lookup", "accepted", "QK-BBB", None, 'a "b"\r\nc\nd', None),
        ("lookup", "accepted", "QK-EEE", None, None, None),
        ("lookup", "short", None, None, None, None),
        ("lookup", "long", None, None, None, None),
        ("serials", "accepted", "QK-AAA", "msn  1 ", "7100", "M"),
        ("serials", "short", None, None, None, None),
        ("m.csv", "accepted", None, "MSN 1", "7100", None),
        ("m.csv", "short", None, None, None, None),
        ("m.csv", "long", None, None, None, None),
    ], key=str)
    lines = {tuple(r) for r in read_table(spark, f"{scratch}/quarantine").collect()}
    assert ("lookup", "long", '"QK,DDD","1\r\n2",x,y') in lines and ("m.csv", "short", "MSN 2") in lines
    masters = read_table(spark, f"{scratch}/manufacturer_masters")
    assert masters.columns == ["source", "manufacturer_serial_number", "aircraft_model"] and masters.count() == 1
