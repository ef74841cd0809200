"""Clinic usage analytics: attendance, visits, patient flow, room states and contacts."""
