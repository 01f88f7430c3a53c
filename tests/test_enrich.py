"""Batched enrichment through a caller-supplied lookup."""


from terrace.plans import claims as C
from terrace.plans import telematics as TM
from terrace.sources.tables import read_source


def _gazetteer_service(rows):
    table = {r.address: (r.latitude, r.longitude) for r in rows}

    def factory():
        def lookup(address):
            if address not in table:
                raise KeyError(address)  # an unknown address, as a real service would fail
            lat, lon = table[address]
            return {"latitude": lat, "longitude": lon}

        return lookup

    return factory


def test_service_geocoding_equals_gazetteer_join(spark, tiny_dir):
    holders = C.silver_policyholders(C.holder_changes(spark, tiny_dir)).select("customer_id", "address")
    gaz = read_source(spark, tiny_dir, "gazetteer")
    via_join = {r.customer_id: tuple(r.lat_long) for r in TM.geocode_policyholders(holders, gaz).collect()}
    via_service = {r.customer_id: tuple(r.lat_long) for r in TM.geocode_with(holders, _gazetteer_service(gaz.collect())).collect()}
    assert via_join == via_service
    assert any(v == (None, None) for v in via_join.values())
