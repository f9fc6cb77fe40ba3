"""Airtime: PySpark viewership and advertising data jobs for a streaming TV service."""
