"""Data-quality operators: the contract, the quality gate, audits and profiles."""
