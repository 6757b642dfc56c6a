"""The modelling report for analysts and the executive report for decision makers, both covering the full mart."""
