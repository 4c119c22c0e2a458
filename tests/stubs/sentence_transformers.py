"""Test stub for ``sentence_transformers``. The model name is parsed as the model's only weight."""

import numpy as np


class Tensor:
    def __init__(self, value):
        self.value = value

    def float(self):
        return self

    def cpu(self):
        return self

    def numpy(self):
        return np.array(self.value)


class SentenceTransformer:
    def __init__(self, name):
        self.weight = float(name)

    def state_dict(self):
        return {"weight": Tensor(self.weight)}

    def encode(self, texts, batch_size):
        return np.array([[len(text), self.weight] for text in texts])
