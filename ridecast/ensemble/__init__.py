"""Model ensembling: held-out prediction logs, blending, stacking and additive component models."""
