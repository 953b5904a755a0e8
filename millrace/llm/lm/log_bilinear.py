"""A log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

Context token embeddings are multiplied by position-specific matrices and summed into a predicted
vector. The softmax is hierarchical: it predicts a frequency class and then a token in that class,
so exact normalisation needs two small matrix products instead of one over the whole vocabulary.
Less frequent tokens are grouped into bundles, and a third level predicts the token in the bundle,
which keeps classes small for large vocabularies. Every token still has its own vectors.

An outcome's logit is its unigram log-probability plus the dot product of its vector with the
predicted vector. The unigram distribution is also the noise distribution, and an untrained model
reproduces it.
"""

from collections.abc import Iterator

import numpy as np

from millrace.llm.arrays import lengths_to_offsets, concat_ranges, runs

# Noise samples per true outcome.
CLASS_NOISE, TOKEN_NOISE = 32, 1
LEARNING_RATE = 0.2
TOKENS_PER_STEP = 2048
TOKENS_PER_MATMUL = 16_384
# The first SINGLE_TOKENS tokens each get a class entry; the rest share one per BUNDLE tokens.
SINGLE_TOKENS, BUNDLE = 16_384, 32


class LogBilinear:
    """A model over zero-based token ids. ``counts`` must be positive and roughly descending.

    ``state`` holds all trainable parameters, with one row per input token, outcome and position
    matrix row. Its last column is the AdaGrad sum of squared gradients, which scales row updates.
    """

    def __init__(self, counts: np.ndarray, context: int, dimensions: int, classes: int):
        self.context = context
        self.tokens = len(counts)
        self.singles = min(self.tokens, SINGLE_TOKENS)
        padding = (self.singles - self.tokens) % BUNDLE
        bundles = np.pad(counts[self.singles :], (0, padding)).reshape(-1, BUNDLE)
        counts = np.append(counts[: self.singles], bundles.sum(axis=1))
        self.entries = len(counts)
        entries = np.arange(self.entries, dtype=np.min_scalar_type(self.entries))
        self.entry_of = entries.repeat(np.where(entries < self.singles, 1, BUNDLE))
        cumulative_mass = lengths_to_offsets(np.ceil(np.sqrt(counts)))
        self.class_of = np.unique(
            cumulative_mass[:-1] * classes // cumulative_mass[-1], return_inverse=True
        )[1]
        class_counts = np.bincount(self.class_of, counts)

        # Outcomes are ordered as entries, classes, bundle members. A choice is one softmax's slice.
        self.classes = slice(self.entries, self.entries + len(class_counts))
        self.choices = [*runs(self.class_of), self.classes]
        noise_probs = np.append(
            counts / class_counts[self.class_of], class_counts / counts.sum()
        )
        noise_probs = np.append(noise_probs, bundles / counts[self.singles :, None])
        # Clip so that the logits for the last bundle's padding stay finite.
        self.log_noise = np.log(np.maximum(noise_probs, 1e-30)).astype(np.float32)
        self.noise_ends = np.cumsum(noise_probs)

        self.first_outcome = self.tokens + 1
        self.first_position = self.first_outcome + len(noise_probs)
        self.state = np.zeros(
            (self.first_position + context * dimensions, dimensions + 1), "f4"
        )
        embeddings = np.random.default_rng(0).normal(
            0, 0.1, (self.first_outcome, dimensions)
        )
        self.state[: self.first_outcome, :-1] = embeddings
        self.state[self.first_position :, :-1] = (
            np.tile(np.eye(dimensions), (context, 1)) / context
        )
        self.state[:, -1] = 1
        # Every token updates the position matrices, so they start with a lower learning rate.
        self.state[self.first_position :, -1] = TOKENS_PER_STEP

    def __getstate__(self) -> dict:
        return {
            **vars(self),
            "state": pack_state_rows(self.state),
            "width": self.state.shape[1],
        }

    def __setstate__(self, serialized: dict) -> None:
        state = unpack_state_rows(serialized["state"], serialized.pop("width"))
        vars(self).update(serialized, state=state)

    def train(
        self, tokens: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled training pass over concatenated texts of the given lengths."""
        order = rng.permutation(len(tokens))
        for _, contexts, targets in self._batches(
            tokens, lengths, order, TOKENS_PER_STEP
        ):
            self._step(contexts, targets, rng)

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each token given its context."""
        result = np.zeros(len(tokens))
        vectors = self.state[self.first_outcome : self.first_position, :-1].copy()
        vectors[:, -1] += self.log_noise
        bundles = vectors[self.classes.stop :].reshape(-1, BUNDLE, vectors.shape[1])
        order = np.arange(len(tokens))
        for indices, contexts, targets in self._batches(
            tokens, lengths, order, TOKENS_PER_MATMUL
        ):
            predicted = self._predict(contexts)[1]
            log_probs = np.zeros(len(indices), np.float32)
            for rows, choice, labels in self._decisions(self.entry_of[targets]):
                outcomes = self.choices[choice]
                logits = vectors[outcomes] @ predicted[rows].T
                log_probs[rows] += _compute_log_probs(logits, labels - outcomes.start)
            rows = np.flatnonzero(targets >= self.singles)
            bundle, member = np.divmod(targets[rows] - self.singles, BUNDLE)
            logits = bundles.take(bundle, axis=0) @ predicted[rows, :, None]
            log_probs[rows] += _compute_log_probs(logits[:, :, 0].T.copy(), member)
            result[indices] = log_probs
        return result

    def _batches(
        self, tokens: np.ndarray, lengths: np.ndarray, order: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices, contexts and targets sorted by entry, padding texts with start tokens."""
        padded_indices = concat_ranges(
            lengths_to_offsets(lengths + self.context)[:-1] + self.context, lengths
        )
        padded_length = len(tokens) + self.context * len(lengths)
        padded = np.full(padded_length, self.tokens, np.min_scalar_type(self.tokens))
        padded[padded_indices] = tokens
        for start in range(0, len(order), size):
            indices = order[start : start + size]
            indices = indices[np.argsort(self.entry_of[tokens[indices]], kind="stable")]
            contexts = padded[
                padded_indices[indices, None] - np.arange(1, self.context + 1)
            ]
            yield indices, contexts, tokens[indices]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return context embeddings and predicted vectors, whose last element is 1 for the bias."""
        embeddings = self.state.take(contexts, axis=0)[:, :, :-1].reshape(
            len(contexts), -1
        )
        predicted = embeddings @ self.state[self.first_position :, :-1]
        predicted[:, -1] = 1
        return embeddings, predicted

    def _decisions(
        self, entries: np.ndarray
    ) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield the rows, choice index and labels of each softmax, skipping single-entry classes."""
        classes = self.class_of[entries]
        yield slice(None), len(self.choices) - 1, self.entries + classes
        for rows in runs(classes):
            outcomes = self.choices[classes[rows.start]]
            if outcomes.stop - outcomes.start > 1:
                yield rows, classes[rows.start], entries[rows]

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one NCE training step at the class, entry and bundle member levels."""
        embeddings, predicted = self._predict(contexts)
        entries = self.entry_of[targets]
        grad_predicted = self._contrast_classes(predicted, self.class_of[entries])
        grad_predicted += self._contrast_within(
            predicted, self.class_of[entries], entries, rng
        )
        if len(rows := np.flatnonzero(targets >= self.singles)):
            members = targets[rows] - self.singles
            choices = len(self.choices) + members // BUNDLE
            outcomes = self.classes.stop + members
            grad_predicted[rows] += self._contrast_within(
                predicted[rows], choices, outcomes, rng
            )
        grad_predicted[:, -1] = 0
        grad_inputs = grad_predicted @ self.state[self.first_position :, :-1].T
        self._ascend(contexts.ravel(), grad_inputs.reshape(contexts.size, -1))
        self._ascend(
            np.arange(self.first_position, len(self.state)),
            embeddings.T @ grad_predicted,
        )

    def _contrast_classes(
        self, predicted: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Update the class vectors and return the gradient with respect to ``predicted``.

        There are few enough classes to use all as noise, weighted by their expected sample counts.
        """
        rows = self.first_outcome + np.arange(self.classes.start, self.classes.stop)
        vectors = self.state[rows, :-1]
        target_indices = (np.arange(len(classes)), classes)
        posteriors = _nce_posterior(predicted @ vectors.T, CLASS_NOISE)
        errors = posteriors * (-CLASS_NOISE * np.exp(self.log_noise[self.classes]))
        errors[target_indices] += 1 - posteriors[target_indices]
        self._ascend(rows, errors.T @ predicted)
        return errors @ vectors

    def _contrast_within(
        self,
        predicted: np.ndarray,
        choices: np.ndarray,
        outcomes: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Update outcome vectors by NCE within their class or bundle; return ``predicted``'s gradient."""
        draws = choices + rng.random((TOKEN_NOISE, len(outcomes)))
        noise_samples = np.searchsorted(self.noise_ends[:-1], draws)
        rows = self.first_outcome + np.vstack([outcomes, noise_samples])
        vectors = self.state.take(rows, axis=0)[:, :, :-1]
        errors = -_nce_posterior(
            np.einsum("kij,ij->ki", vectors, predicted), TOKEN_NOISE
        )
        errors[0] += 1
        gradients = np.einsum("ki,ij->kij", errors, predicted)
        self._ascend(rows.ravel(), gradients.reshape(rows.size, -1))
        return np.einsum("ki,kij->ij", errors, vectors)

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply an AdaGrad update to the given rows of ``state``, summing over duplicate rows."""
        is_active = np.zeros(len(self.state), bool)
        is_active[rows] = True
        active_rows = np.flatnonzero(is_active)
        row_to_slot = np.empty(len(self.state), np.intp)
        row_to_slot[active_rows] = np.arange(len(active_rows))
        width = gradients.shape[1]
        flat_indices = (row_to_slot[rows, None] * width + np.arange(width)).ravel()
        grad_sums = np.zeros((len(active_rows), width), np.float32)
        # An unpickled array has a copy of the built-in dtype, which makes np.add.at much slower.
        np.add.at(grad_sums.ravel(), flat_indices, gradients.ravel().view(np.float32))
        state = self.state.take(active_rows, axis=0)
        state[:, -1] += np.einsum("ij,ij->i", grad_sums, grad_sums) / width
        state[:, :-1] += grad_sums * (LEARNING_RATE / np.sqrt(state[:, -1:]))
        self.state[active_rows] = state


def pack_state_rows(rows: np.ndarray) -> bytes:
    """Serialize state rows, with vectors as float16 and the unbounded AdaGrad sums as float32."""
    records = np.empty(len(rows), _packed_row_dtype(rows.shape[1]))
    records["vector"], records["sum"] = rows[:, :-1], rows[:, -1]
    return records.tobytes()


def unpack_state_rows(serialized: bytes, width: int) -> np.ndarray:
    """Deserialize state rows produced by ``pack_state_rows``."""
    records = np.frombuffer(serialized, _packed_row_dtype(width))
    rows = np.empty((len(records), width), np.float32)
    rows[:, :-1], rows[:, -1] = records["vector"], records["sum"]
    return rows


def _packed_row_dtype(width: int) -> np.dtype:
    return np.dtype([("vector", "f2", (width - 1,)), ("sum", "f4")])


def _compute_log_probs(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax of the target row in each column. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _nce_posterior(scores: np.ndarray, n_noise_samples: int) -> np.ndarray:
    """Return the posterior probability that an outcome came from the data rather than noise."""
    odds = np.exp(np.minimum(scores, 30))
    return odds / (odds + n_noise_samples)
