"""Reference implementation of interpolated Kneser-Ney smoothing that follows the definition directly."""

import math
import re
from collections import Counter, defaultdict

from loadbay.functions.strings import WORD_SEPARATORS


def words_in(text):
    return re.findall(f"[^{re.escape(WORD_SEPARATORS)}]+", (text or "").lower())


class ReferenceModel:
    def __init__(self, texts, context_words=2, discount=0.75):
        self.context_words = context_words
        self.discount = discount
        self.counts = defaultdict(Counter)
        self.vocabulary = {word for text in texts for word in words_in(text)}
        for words in map(words_in, texts):
            for pos in range(1, len(words)):
                self.counts[self.context(words, pos)][words[pos]] += 1
        for length in range(context_words, 0, -1):
            for context in [
                context for context in self.counts if len(context) == length
            ]:
                self.counts[context[1:]].update(self.counts[context].keys())
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }

    def context(self, words, pos):
        return tuple(
            words[i] if i >= 0 else None for i in range(pos - self.context_words, pos)
        )

    def known(self, text):
        return [word for word in words_in(text) if word in self.vocabulary]

    def probability(self, context, word):
        backoff = (
            self.probability(context[1:], word) if context else 1 / len(self.vocabulary)
        )
        if context not in self.totals:
            return backoff
        counts = self.counts[context]
        return (
            max(counts[word] - self.discount, 0) + self.discount * len(counts) * backoff
        ) / self.totals[context]

    def distribution(self, context):
        return {word: self.probability(context, word) for word in self.vocabulary}

    def after(self, prompt):
        return self.distribution(
            self.context(self.known(prompt), len(self.known(prompt)))
        )

    def perplexities(self, texts):
        return self.perplexity(texts, 0), self.perplexity(texts, 1)

    def perplexity(self, texts, order_reduction):
        log_probs = [
            math.log(
                self.probability(self.context(words, pos)[order_reduction:], words[pos])
            )
            for words in map(self.known, texts)
            for pos in range(1, len(words))
        ]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None
