"""Assembled jobs: the service-request pipeline and its gated build."""
