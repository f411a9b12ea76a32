"""Gold models and business measures, as DataFrame → DataFrame functions."""
