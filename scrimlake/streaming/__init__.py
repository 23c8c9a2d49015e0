"""Streaming jobs that update warehouse tables as crawled files arrive."""
