"""User and session analytics on the lake: profiles, funnels, sketches and small models."""
