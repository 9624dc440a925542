"""Evaluation of question-answering assistants: ground truth, judging and scoring."""
