"""Incremental loads that keep stored tables up to date as export files arrive."""
