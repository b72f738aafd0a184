"""Structured Streaming versions of the shop's sequential jobs.

* :mod:`bazaar.streaming.pos_stream` - point-of-sale admission and recording
* :mod:`bazaar.streaming.orders_stream` - checkout of a stream of carts
* :mod:`bazaar.streaming.units_stream` - units sold kept current as lines arrive
"""
