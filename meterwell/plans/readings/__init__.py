"""Meter readings: allocation to calendar periods, incremental loading, audits and profiles."""
