"""Proxy request pipeline: validation, options, stubs, caching, sessions and counters."""
